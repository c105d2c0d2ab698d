"""Byte-pair encoding (BPE) using a distinct-word table, and decoding using a vocabulary lookup.

Texts are split into words during the scan. Each distinct word is encoded once, and its token ids
are joined back to its occurrences. Word frequencies are heavily skewed, so the join is split in
two: a bounded set of the most frequent words is broadcast, and only the remaining words go through
a shuffle join. This keeps hot keys from overloading a single task.

Broadcast lookups operate on whole arrays within the scan. Exploding to one row per word or token
would be several times as expensive and need another shuffle to reassemble the documents.
"""

import json
import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    floor,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    unhex,
)
from tokenizers import Tokenizer, decoders

from tidelake.llm.arrays import (
    EncodedWords,
    expand_runs,
    list_lengths,
    build_list_array,
    counts_to_offsets,
    pack_binary,
    slice_by_size,
    unpack_binary,
    dictionary_encode_words,
)
from tidelake.llm.corpus import document_key, configure_arrow_batch_size, sanitised_text
from tidelake.operators.joins import lookup_join
from tidelake.session import (
    Scratch,
    checkpoint_to_parquet,
    force_executor_evaluation,
    shuffles_released,
)

MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_WORD_BYTES = 24
# Below this frequency, shuffling a word's occurrences is cheaper than broadcasting the word.
MIN_BROADCAST_FREQUENCY = 4

# A word ends at ASCII whitespace, or where punctuation follows a Latin letter. These boundaries
# are unaffected by normalisation; any finer splitting is left to the tokenizer.
_PUNCTUATION_BOUNDARY_PATTERN = r"([a-zA-ZÀ-ÖØ-öø-ÿ])([!-&(-/:;?])"
_PROBE_TEXT = "It's 42,  isn't it?\n\tYes. Café (no)!"
_SUB_BATCH_BYTES = 6 << 20
# The last byte of each whitespace character in UTF-8.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
# Byte-level vocabularies map these bytes to code points from U+0100 up, and the rest to Latin-1.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]

Splitter = Callable[[pa.Array], EncodedWords]


def encode(
    docs: DataFrame, tokenizer_path: str, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Tokenize each input row and return its ``doc_id`` and token ``ids``.

    No special tokens are added and nothing is truncated or padded; special tokens already in the
    text are recognised. Null and empty texts produce no tokens. Duplicate rows and rows with a
    null id are encoded normally. The tokenizer may drop whitespace or, like byte-level tokenizers,
    attach it to the next word. Tokenizers whose word encoding depends on context are rejected.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json, splitter = _load_word_tokenizer(tokenizer_path)
    texts = docs.select(document_key(), sanitised_text())
    with Scratch() as scratch, shuffles_released(docs.sparkSession):
        word_table = scratch.table(_build_word_table(texts, splitter, tokenizer_json))
        is_frequent = _is_frequent(word_table, max_broadcast_words)
        frequent_words = _broadcast_table(
            word_table.filter(is_frequent).select("word", "ids")
        )
        rare_words = _find_rare_words(texts, splitter, frequent_words)
        rare_ids_by_doc = checkpoint_to_parquet(
            lookup_join(rare_words, word_table.filter(~is_frequent), "word", "inner")
            .groupBy("doc")
            .agg(
                sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare")
            )
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_ids = _read_broadcast_columns(frequent_words, "word", "ids")
        for batch, words in _pretokenize_batches(batches, splitter):
            rare_ids = batch["rare"].flatten().cast(known_ids.type)
            indices = _lookup_word_indices(words, known_words)
            indices[indices < 0] = len(known_words) + np.arange(len(rare_ids))
            ids_by_word = pa.concat_arrays([known_ids, rare_ids]).take(indices)
            counts = np.diff(
                counts_to_offsets(list_lengths(ids_by_word))[
                    counts_to_offsets(words.counts)
                ]
            )
            ids = build_list_array(counts, ids_by_word.flatten())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    joined = lookup_join(texts, rare_ids_by_doc, "doc").select(
        "doc.doc_id", "text", "rare"
    )
    return joined.mapInArrow(
        encode_batches, f"{_column_ddl(joined, 'doc_id')}, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text for each row, including special tokens.

    Each id is looked up in the vocabulary. Byte-level pieces are concatenated and decoded as UTF-8,
    with replacement characters for invalid sequences. If the tokenizer has no decoder, pieces are
    joined with spaces. Other decoders are rejected. Null and out-of-vocabulary ids are skipped, and
    null or empty ``ids`` decode to an empty string.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocab = [
        tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    if tokenizer.decoder is None:
        decoded = concat_ws(" ", _pieces(vocab))
    elif isinstance(tokenizer.decoder, decoders.ByteLevel):
        hex_text = concat_ws("", _pieces(_pieces_to_hex(vocab)))
        decoded = make_valid_utf8(unhex(hex_text).cast("string"))
    else:
        raise ValueError(
            f"{Path(tokenizer_path).name} has a decoder that is not byte-level"
        )
    return force_executor_evaluation(encoded).select(
        "doc_id", "ids", decoded.alias("decoded")
    )


def _pieces(vocab: list[str | None]) -> Column:
    # Token ids are dense, so the lookup table is an array indexed by id.
    table = from_json(lit(json.dumps(vocab)), "array<string>")
    return transform("ids", lambda token_id: get(table, token_id))


def _pieces_to_hex(pieces: list[str | None]) -> list[str | None]:
    """Hex-encode each piece's bytes, using UTF-8 for pieces outside the byte-level alphabet."""
    byte_map = {
        chr(byte): byte for byte in range(256) if byte not in _NON_PRINTABLE_BYTES
    }
    byte_map |= {
        chr(code): byte for code, byte in enumerate(_NON_PRINTABLE_BYTES, 0x100)
    }

    def to_bytes(piece: str) -> bytes:
        return (
            bytes(map(byte_map.get, piece))
            if byte_map.keys() >= set(piece)
            else piece.encode()
        )

    return [piece and to_bytes(piece).hex() for piece in pieces]


def _split_dropping_whitespace(texts: pa.Array) -> EncodedWords:
    return dictionary_encode_words(
        pc.replace_substring_regex(texts, _PUNCTUATION_BOUNDARY_PATTERN, r"\1 \2")
    )


def _split_keeping_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts into words losslessly, keeping each word's leading whitespace."""
    data, offsets = unpack_binary(texts)
    is_word_start = np.isin(data[1:], list(b" \t\r\n")) & ~np.isin(
        data[:-1], _WHITESPACE_LAST_BYTES
    )
    boundaries = np.union1d(offsets, np.flatnonzero(is_word_start) + 1)
    encoded = pack_binary(data, boundaries).cast(pa.string()).dictionary_encode()
    return EncodedWords(
        np.diff(boundaries.searchsorted(offsets)),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], splitter: Splitter
) -> Iterator[tuple[pa.RecordBatch, EncodedWords]]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SUB_BATCH_BYTES
        ):
            yield batch[row_slice], splitter(batch["text"][row_slice])


def _column_ddl(df: DataFrame, name: str) -> str:
    return df.select(name).schema.toNullable().toDDL()


def _load_word_tokenizer(tokenizer_path: str) -> tuple[str, Splitter]:
    """Return the tokenizer JSON and a splitter for which per-word and full-text encoding match."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    for splitter in (_split_dropping_whitespace, _split_keeping_whitespace):
        words = splitter(pa.array([probe]))
        texts = [probe, *words.distinct.take(words.places).tolist()]
        text_encoding, *word_encodings = (
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        if text_encoding.ids == [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]:
            return tokenizer.to_str(), splitter
    raise ValueError(
        f"{Path(tokenizer_path).name} does not encode each word on its own"
    )


def _build_word_table(
    texts: DataFrame, splitter: Splitter, tokenizer_json: str
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _pretokenize_batches(batches, splitter):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.places)}
            )

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for words in batches:
            ids = [
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in words.tolist()
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.withColumn("ids", encode_words("word"))


def _is_frequent(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent short words."""
    is_short = octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    is_eligible = is_short & (col("count") >= MIN_BROADCAST_FREQUENCY)
    # Eight buckets per power of two keep the histogram to a few hundred rows for any corpus.
    bucket = floor(8 * log2("count"))
    histogram = sorted(
        word_table.filter(is_eligible).groupBy(bucket).count().collect(), reverse=True
    )
    totals = accumulate(n_words for _, n_words in histogram)
    top_buckets = [
        row[0] for row, total in zip(histogram, totals, strict=True) if total <= limit
    ]
    return is_eligible & (bucket >= min(top_buckets, default=math.inf))


def _broadcast_table(df: DataFrame) -> Broadcast:
    """Broadcast a DataFrame of bounded size as compressed Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(df.toArrow(), sink, compression="zstd")
    return df.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())


def _read_broadcast_columns(broadcast: Broadcast, *columns: str) -> list[pa.Array]:
    table = pq.ParquetFile(pa.BufferReader(broadcast.value)).read(
        columns, use_threads=False
    )
    return [column.combine_chunks() for column in table.columns]


def _find_rare_words(
    texts: DataFrame, splitter: Splitter, frequent_words: Broadcast
) -> DataFrame:
    """Return ``doc``, ``position`` and ``word`` for each occurrence of a non-broadcast word."""

    def find_unmatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        [known_words] = _read_broadcast_columns(frequent_words, "word")
        for batch, words in _pretokenize_batches(batches, splitter):
            is_rare = _lookup_word_indices(words, known_words) < 0
            row_indices, positions = (
                column[is_rare] for column in expand_runs(words.counts)
            )
            columns = [
                batch["doc"].take(row_indices),
                positions,
                words.distinct.take(words.places[is_rare]),
            ]
            yield pa.record_batch(columns, ["doc", "position", "word"])

    return texts.mapInArrow(
        find_unmatched, f"{_column_ddl(texts, 'doc')}, position long, word string"
    )


def _lookup_word_indices(words: EncodedWords, known_words: pa.Array) -> np.ndarray:
    """Return the index in ``known_words`` of each word occurrence, or -1 if it is missing."""
    matches = pc.index_in(known_words, words.distinct)
    indices = np.full(len(words.distinct), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices[words.places]

"""Count tokens per section or field using the tokens' character offsets.

Encoding sections separately changes the tokens at their boundaries, so the counts would not sum to
the document total. Instead, each text is encoded once in full, and the character spans of its
tokens are interval-joined to the spans of its sections. Both are in the same row, so the join is a
merge of sorted spans within the scan and needs no shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from enum import StrEnum
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    lit,
    posexplode_outer,
    split,
    struct,
    transform,
)

from tidelake.llm.arrays import (
    expand_runs,
    list_lengths,
    build_list_array,
    counts_to_offsets,
    iter_paired_sub_batches,
    run_start_mask,
    unpack_binary,
)
from tidelake.llm.corpus import configure_arrow_batch_size, sanitised_text

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and
# whitespace.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = "array<struct<n_tokens: long, n_crossing: long>>"
_LONG_WHITESPACE_LENGTH = 100_000


class CrossingPolicy(StrEnum):
    """How to assign a token that overlaps several sections. Ties go to the section listed first."""

    FIRST = "first"
    LAST = "last"
    LARGEST_OVERLAP = "largest_overlap"


def line_sections() -> Column:
    """Return one section per line of ``text``, newline included. The first is the ``title``."""
    line_lengths = transform(split(sanitised_text(), r"(?<=\n)(?!\z)"), length)

    @arrow_udf(_SECTIONS_SCHEMA)
    def build_sections_udf(lengths: pa.Array) -> pa.Array:
        n_lines = list_lengths(lengths)
        sizes = lengths.flatten().to_numpy()
        _, line_idx = expand_runs(n_lines)
        starts = counts_to_offsets(sizes)[:-1]
        starts = starts - starts[np.arange(len(line_idx)) - line_idx]
        names = pa.array(["title", "body"]).take(np.minimum(line_idx, 1))
        fields = [names, starts, starts + sizes], ["name", "start", "end"]
        return build_list_array(n_lines, pa.StructArray.from_arrays(*fields))

    return build_sections_udf(line_lengths)


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into one text with a section per field, treating nulls as empty.

    Returns ``doc_id``, ``text`` and ``sections``.
    """
    values = [coalesce(df[name].cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(struct(lit(name), start, start + length(value)))
        start = start + length(value) + len(separator)
    return df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).cast(_SECTIONS_SCHEMA).alias("sections"),
    )


def count_tokens_per_section(
    docs: DataFrame,
    sections: Column,
    ranks_file: str,
    crossing: CrossingPolicy = CrossingPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Count the tokens in each section using the byte-level vocabulary in ``ranks_file``.

    ``sections`` is an array of (name, start, end) with zero-based, end-exclusive character offsets.
    Sections may overlap, leave gaps or be in any order. Returns one row per section with
    ``doc_id``, ``section_no``, ``name``, ``start``, ``end``, ``n_tokens`` and ``n_crossing`` (its
    tokens that cross its boundary), plus the document-level ``doc_tokens`` and ``n_unassigned``
    (tokens that overlap no section). Each token is counted once, so the section counts and
    ``n_unassigned`` sum to ``doc_tokens``.

    Null text is treated as empty. A section that is empty or has a null bound gets no tokens. A
    document without sections yields one row with null section columns. Input rows are counted
    independently, including duplicates.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary, crossing = Path(ranks_file).read_bytes(), CrossingPolicy(crossing)

    @arrow_udf(f"doc_tokens long, n_unassigned long, counts {_COUNTS_SCHEMA}")
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = SpanEncoder(vocabulary)
        for texts, spans in batches:
            for sub_texts, sub_spans in iter_paired_sub_batches(texts, spans):
                yield _assign_tokens_to_sections(
                    encoder, sub_texts, sub_spans, crossing
                )

    df = docs.select(
        "doc_id", sanitised_text(), sections.cast(_SECTIONS_SCHEMA).alias("sections")
    )
    df = df.withColumn("found", count_tokens_udf("text", "sections")).select(
        "*", "found.*"
    )
    exploded_sections = posexplode_outer(arrays_zip("sections", "counts")).alias(
        "section_no", "section"
    )
    total_cols = "doc_tokens", "n_unassigned"
    return df.select("doc_id", exploded_sections, *total_cols).select(
        "doc_id", "section_no", "section.sections.*", "section.counts.*", *total_cols
    )


class SpanEncoder:
    """Computes the character spans of tokens. Special tokens are encoded as ordinary text."""

    def __init__(self, vocabulary: bytes):
        entries = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "spans", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token counts per text, and token start and end offsets in the concatenated texts.

        A token that contains only some bytes of a character spans that whole character.
        """
        ids = [self._ids(text) for text in texts.tolist()]
        byte_offsets = counts_to_offsets(self._lengths[np.concatenate(ids)])
        data, _ = unpack_binary(texts)
        cumulative_chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        starts = cumulative_chars[byte_offsets[:-1]] - 1
        ends = cumulative_chars[byte_offsets[1:] - 1]
        return (
            np.array(list(map(len, ids))),
            starts.astype(np.int64),
            ends.astype(np.int64),
        )

    def _ids(self, text: str) -> np.ndarray:
        # A very long whitespace run inside a text overflows the encoder's stack. The pattern splits
        # before the run's last character anyway, so splitting there leaves the tokens unchanged.
        splits = []
        if len(text) > _LONG_WHITESPACE_LENGTH:
            runs = regex.finditer(r"\p{White_Space}{64,}", text)
            splits = [run.end() - 1 for run in runs if run.end() < len(text)]
        chunks = (
            text[start:end]
            for start, end in zip([0, *splits], [*splits, None], strict=True)
        )
        encode = self._encoding.encode_to_numpy
        return np.concatenate(
            [encode(chunk, disallowed_special=()) for chunk in chunks]
        )


def _assign_tokens_to_sections(
    encoder: SpanEncoder, texts: pa.Array, sections: pa.Array, crossing: CrossingPolicy
) -> pa.StructArray:
    doc_tokens, token_starts, token_ends = encoder.spans(texts)
    n_sections = list_lengths(sections)
    text_idx, _ = expand_runs(n_sections)
    starts, ends = _section_spans(
        sections.flatten(), text_idx, pc.utf8_length(texts).to_numpy()
    )

    # The tokens that overlap a section are contiguous, so two binary searches find them all.
    first_token_idx = np.searchsorted(token_ends, starts, side="right")
    n_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token_idx, 0
    )
    section_idx, positions = expand_runs(n_overlapping)
    token_idx = first_token_idx[section_idx] + positions
    overlap_starts = np.maximum(token_starts[token_idx], starts[section_idx])
    overlap_ends = np.minimum(token_ends[token_idx], ends[section_idx])

    match crossing:
        case CrossingPolicy.FIRST:
            sort_key = overlap_starts
        case CrossingPolicy.LAST:
            sort_key = -overlap_ends
        case CrossingPolicy.LARGEST_OVERLAP:
            sort_key = overlap_starts - overlap_ends
    order = np.lexsort((sort_key, token_idx))
    selected = order[run_start_mask(token_idx[order])]
    is_crossing = (overlap_ends - overlap_starts)[selected] < (
        token_ends - token_starts
    )[token_idx[selected]]
    n_tokens = np.bincount(section_idx[selected], minlength=len(text_idx))
    n_crossing = np.bincount(
        section_idx[selected][is_crossing], minlength=len(text_idx)
    )
    counts = pa.StructArray.from_arrays(
        [n_tokens, n_crossing], ["n_tokens", "n_crossing"]
    )
    n_assigned = np.bincount(text_idx, n_tokens, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [doc_tokens, doc_tokens - n_assigned, build_list_array(n_sections, counts)],
        ["doc_tokens", "n_unassigned", "counts"],
    )


def _section_spans(
    sections: pa.StructArray, text_idx: np.ndarray, text_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return section start and end offsets in the concatenated texts, clipped to their own text."""
    starts = pc.struct_field(sections, "start").fill_null(np.iinfo(np.int64).max)
    ends = pc.struct_field(sections, "end").fill_null(0)
    text_offsets = counts_to_offsets(text_lengths)[text_idx]
    limits = text_lengths[text_idx]
    return [
        text_offsets + np.clip(bounds.to_numpy(), 0, limits)
        for bounds in (starts, ends)
    ]

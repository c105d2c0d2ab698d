"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

A corpus has nearly as many distinct shingles as words, so their frequencies are too expensive to
broadcast or join row by row. Instead, the documents are hashed into batches and the shingle hash
range is split into the same number of partitions. Each batch sends each partition one packed list
of its distinct shingles and their counts. The partition sums the counts and returns IDF weights in
the same order. Even the most common shingle is shuffled only once per batch. For up to a terabyte
of text, a shingle costs about seven bytes; beyond that the lists get short and the cost approaches
a full row per shingle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from tidelake.llm.arrays import (
    expand_runs,
    counts_to_offsets,
    pack_binary,
    iter_sub_batches,
    run_start_mask,
    splitmix64,
    hash_strings,
    unpack_binary,
    dictionary_encode_words,
)
from tidelake.llm.corpus import document_key, configure_arrow_batch_size, sanitised_text
from tidelake.session import get_shuffle_partitions

BATCH_BYTES = 8 << 20

# The high bits of a hash determine its partition, so only the low bits need to be shuffled.
_FINGERPRINT_BYTES = 6


class TermFrequencies(NamedTuple):
    """Sparse term-frequency matrix for a batch, over its sorted ``distinct`` shingles.

    Text ``owners[i]`` contains shingle ``distinct[places[i]]`` exactly ``frequencies[i]`` times.
    """

    distinct: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    frequencies: np.ndarray


def compute_tfidf_vectors(
    docs: DataFrame, n_words: int, least_shared: float = 0.0
) -> DataFrame:
    """Return each row's ``doc`` key with its sorted ``shingles`` and ``weights`` as packed binary.

    A shingle is a 64-bit hash of ``n_words`` consecutive lowercased words, split on ASCII
    whitespace. A text with fewer words, or none, yields one shingle. A weight is the 32-bit float
    ``tf * (1 + ln((1 + rows) / (1 + rows with the shingle)))``. Both columns are null if the
    fraction of the weight on shingles shared with other rows is below ``least_shared``, both
    with and without :func:`clip_to_median` applied.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), sanitised_text())
    n_rows, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    # Include per-row memory overhead, which applies even when the text is empty.
    estimated_bytes = (n_bytes or 0) + 64 * n_rows
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    n_batches = n_tasks * max(1, math.ceil(estimated_bytes / BATCH_BYTES / n_tasks))
    batches = texts.withColumn(
        "batch", pmod(xxhash64("doc"), lit(n_batches)).cast("int")
    )
    batches = batches.repartitionById(n_tasks, "batch")

    idf_weights = (
        batches.groupBy("batch")
        .applyInArrow(
            lambda batch: _count_by_partition(batch, n_words, n_batches),
            "part int, sender int, fingerprints binary, counts binary",
        )
        .repartitionById(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(
            lambda partition: _compute_partition_idf(partition, n_rows),
            "part int, sender int, idf binary",
        )
        .repartitionById(n_tasks, "sender")
    )
    return (
        batches.groupBy("batch")
        .cogroup(idf_weights.groupBy("sender"))
        .applyInArrow(
            lambda batch, batch_idf: _build_vectors(
                batch, batch_idf, n_words, n_rows, least_shared
            ),
            f"{texts.select('doc').schema.toDDL()}, shingles binary, weights binary",
        )
    )


def clip_to_median(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cap the weights of concatenated vectors at each vector's lower median."""
    sizes = np.diff(offsets)
    sort_keys = np.repeat(np.arange(len(sizes)) << 32, sizes)
    # Positive floats sort in the same order as their bit patterns.
    sort_keys |= weights.view(np.uint32)
    sort_keys.sort()
    medians = (
        sort_keys[offsets[:-1] + (sizes - 1) // 2].astype(np.uint32).view(np.float32)
    )
    return np.minimum(weights, np.repeat(medians, sizes))


def _extract_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count per text and all shingle hashes in order of occurrence."""
    words = dictionary_encode_words(pc.utf8_lower(texts))
    # Zero-pad each text so that a short text's shingle does not include words from the next.
    text_offsets = counts_to_offsets(words.counts + n_words)
    text_idx, positions = expand_runs(words.counts)
    hashes = np.zeros(text_offsets[-1], np.uint64)
    hashes[text_offsets[text_idx] + positions] = hash_strings(words.distinct)[
        words.places, 0
    ]

    sizes = np.maximum(1, words.counts - n_words + 1)
    text_idx, positions = expand_runs(sizes)
    starts = text_offsets[text_idx] + positions
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        shingles = splitmix64(shingles + hashes[starts + offset])
    return sizes, shingles


def _count_terms(texts: pa.ChunkedArray, n_words: int) -> TermFrequencies:
    # Use sub-batches: hashing needs many times the text size, and workers do not release memory.
    hashed = (
        _extract_shingles(sub_batch, n_words)
        for sub_batch in iter_sub_batches(texts.combine_chunks())
    )
    sizes, shingles = map(np.concatenate, zip(*hashed, strict=True))
    pairs = np.repeat(np.arange(len(sizes)) << 32, sizes)[np.argsort(shingles)]
    shingles.sort()
    is_run_start = run_start_mask(shingles)
    shingles = shingles[is_run_start]
    pairs |= np.cumsum(is_run_start, dtype=np.int32) - 1
    pairs.sort()
    run_starts = np.flatnonzero(run_start_mask(pairs)).astype(np.int32)
    frequencies = np.diff(run_starts, append=np.int32(len(pairs)))
    pairs = pairs[run_starts]
    return TermFrequencies(
        shingles, (pairs >> 32).astype(np.int32), pairs.astype(np.int32), frequencies
    )


def _count_by_partition(batch: pa.Table, n_words: int, n_partitions: int) -> pa.Table:
    terms = _count_terms(batch["text"], n_words)
    partition_ids = (((terms.distinct >> 32) * n_partitions) >> 32).astype(np.int32)
    partition_starts = np.flatnonzero(run_start_mask(partition_ids))
    offsets = np.append(partition_starts, len(partition_ids))
    fingerprints = terms.distinct.view(np.uint8).reshape(-1, 8)[:, :_FINGERPRINT_BYTES]
    return pa.table(
        {
            "part": partition_ids[partition_starts],
            "sender": pa.repeat(batch["batch"][0], len(partition_starts)),
            "fingerprints": pack_binary(fingerprints, offsets),
            "counts": pack_binary(np.bincount(terms.places).astype(np.int32), offsets),
        }
    )


def _compute_partition_idf(partition: pa.Table, n_rows: int) -> pa.Table:
    counts, offsets = unpack_binary(partition["counts"], np.int32)
    fingerprints = np.zeros((len(counts), 8), np.uint8)
    packed_fingerprints, _ = unpack_binary(partition["fingerprints"], np.uint8)
    fingerprints[:, :_FINGERPRINT_BYTES] = packed_fingerprints.reshape(
        -1, _FINGERPRINT_BYTES
    )
    shingle_idx = _unique_inverse(fingerprints.view(np.uint64).ravel())
    idf = _idf(np.bincount(shingle_idx, counts), n_rows)[shingle_idx]
    return partition.select(["part", "sender"]).append_column(
        "idf", pack_binary(idf, offsets)
    )


def _unique_inverse(values: np.ndarray) -> np.ndarray:
    """Compute the same inverse indices as ``np.unique`` using a fraction of the memory."""
    order = np.argsort(values)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(run_start_mask(values[order]), dtype=np.int32) - 1
    return inverse


def _idf(doc_frequencies: np.ndarray, n_rows: int) -> np.ndarray:
    return (1 + np.log((1 + n_rows) / (1 + doc_frequencies))).astype(np.float32)


def _build_vectors(
    batch: pa.Table, batch_idf: pa.Table, n_words: int, n_rows: int, least_shared: float
) -> pa.Table:
    terms = _count_terms(batch["text"], n_words)
    idf = unpack_binary(batch_idf.sort_by("part")["idf"], np.float32)[0][terms.places]
    weights = idf * terms.frequencies.astype(np.float32)
    is_shared = idf < _idf(np.array(1.5), n_rows)
    sizes = np.bincount(terms.owners)
    is_candidate = np.zeros(len(sizes), bool)
    for weighting in (weights, clip_to_median(weights, counts_to_offsets(sizes))):
        shared_weight, total_weight = (
            np.bincount(terms.owners, w) for w in (weighting * is_shared, weighting)
        )
        is_candidate |= shared_weight >= least_shared * total_weight
    term_mask = is_candidate[terms.owners]
    offsets = counts_to_offsets(sizes * is_candidate)
    columns = {
        "shingles": terms.distinct[terms.places[term_mask]],
        "weights": weights[term_mask],
    }
    for name, values in columns.items():
        columns[name] = pc.if_else(is_candidate, pack_binary(values, offsets), None)
    return pa.table({"doc": batch["doc"], **columns})

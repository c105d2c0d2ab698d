"""Remove repeated passages using merged Burrows-Wheeler transforms (BWTs).

A byte window is repeated if its suffix falls in the same common-prefix interval as another suffix.
A single corpus-wide BWT would need a full pass for every refinement step of the merge, so
:mod:`tidelake.llm.anchors` first partitions the suffixes such that equal windows always land in
the same group:

1. Split texts into segments. A segment whose anchor occurs only once cannot contain a repeat.
2. Deduplicate segments into distinct strings with occurrence counts. If an anchor still has too
   many strings for one task, split them again on longer anchors, up to the full window length.
3. Hash-partition the strings into groups by anchor, and each group into shards. One task builds a
   shard's BWT; another merges a group's BWTs and finds the intervals with multiple occurrences.
4. Join the repeated windows back to every occurrence of their segment.

No step can miss a repeat, and anchor collisions only affect run time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tidelake.llm.anchors import MAX_CHUNK_BYTES, split_into_segments
from tidelake.llm.arrays import (
    expand_runs,
    list_lengths,
    build_list_array,
    counts_to_offsets,
    pack_binary,
    iter_paired_sub_batches,
    run_start_mask,
    unpack_binary,
)
from tidelake.llm.bwt import BurrowsWheelerTransform, merge_transforms, transform
from tidelake.llm.corpus import document_key, text_bytes, configure_arrow_batch_size
from tidelake.operators.joins import lookup_join, union_all
from tidelake.session import (
    Scratch,
    checkpoint_to_parquet,
    get_shuffle_partitions,
    shuffles_released,
)

WINDOW_BYTES = 200
INITIAL_ANCHOR_BYTES = 40
# Sized so that merging a group fits in the CPU cache.
GROUP_BYTES = 384 << 10
SHARDS_PER_GROUP = 4
# Maximum number of bytes that a single anchor contributes to its group.
ANCHOR_LOAD_BYTES = 256 << 10

_SHARD_SCHEMA = (
    "group int, preceding binary, whole_rows array<long>,"
    " strings array<struct<name: binary, n_bytes: int, copies: long>>"
)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs at another position.

    The other occurrence may be in any text, including the same one, and the two may overlap. All
    occurrences are removed. Returns one row per input row with ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans as half-open (start, end) intervals, and the ``kept`` bytes, which
    may start or end in the middle of a character.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows
    count as repeats of each other. Ids, including nulls, are passed through. Empty input returns
    no rows.
    """
    if not 1 <= window <= MAX_CHUNK_BYTES // 2:
        raise ValueError(f"the window must have 1 to {MAX_CHUNK_BYTES // 2} bytes")
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), text_bytes().alias("data"))
    with Scratch() as scratch, shuffles_released(docs.sparkSession):
        occurrences, strings = _find_candidate_segments(texts, window, scratch)
        span = struct(
            *((col("at") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        spans = checkpoint_to_parquet(
            lookup_join(
                occurrences, _find_repeated_spans(strings, window), "name", "inner"
            )
            .groupBy("doc")
            .agg(collect_set(span).alias("spans"))
        )

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_spans in batches:
            for sub_texts, sub_spans in iter_paired_sub_batches(
                batch_texts, batch_spans
            ):
                yield _remove_spans(sub_texts, sub_spans)

    cleaned = lookup_join(texts, spans, "doc").withColumn(
        "rest", remove_spans_udf("data", "spans")
    )
    return cleaned.select(
        "doc.doc_id", length("data").cast("long").alias("n_bytes"), "rest.*"
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Find segments that may contain a repeat, as (occurrences, distinct strings with counts)."""
    anchor_bytes = min(INITIAL_ANCHOR_BYTES, math.ceil(window / 2))
    occurrences = _find_shared_segments(texts, window, anchor_bytes, scratch)
    all_occurrences, all_strings = [], []
    while True:
        digest = unhex(sha2("data", 224)).alias("name")
        occurrences = scratch.table(occurrences.select("*", digest))
        strings = scratch.table(
            occurrences.groupBy("anchor", "data")
            .agg(count("*").alias("copies"), F.sum("n_anchors").alias("n_anchors"))
            .select("*", digest, length("data").alias("n_bytes"))
        )
        is_skewed = (F.sum("n_bytes") > ANCHOR_LOAD_BYTES) & lit(anchor_bytes < window)
        anchors = scratch.table(
            strings.groupBy("anchor")
            .agg(is_skewed.alias("is_crowded"), F.sum("n_anchors").alias("n_anchors"))
            .filter("n_anchors > 1")
        )
        all_occurrences.append(occurrences.select("doc", "at", "name"))
        all_strings.append(
            lookup_join(
                strings, anchors.filter("NOT is_crowded"), "anchor", "left_semi"
            )
        )
        skewed_anchors = anchors.filter("is_crowded")
        if skewed_anchors.isEmpty():
            return union_all(all_occurrences), union_all(all_strings)
        anchor_bytes = window - (window - anchor_bytes) // 5
        occurrences = lookup_join(occurrences, skewed_anchors, "anchor", "left_semi")
        occurrences = _explode_segments(
            occurrences, split_into_segments("data", window, anchor_bytes)
        )


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Only their bytes are materialised."""
    segments_col = split_into_segments("data", window, anchor_bytes).alias("segments")
    segment_metadata = scratch.table(texts.select("doc", segments_col))
    segments = segment_metadata.select("doc", inline("segments"))
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("total"))
        .filter("total > 1")
    )
    shared_segments = scratch.table(
        lookup_join(segments, shared_anchors, "anchor", "left_semi")
        .groupBy("doc")
        .agg(collect_set(struct(*segments.columns[1:])).alias("segments"))
    )
    scratch.release(segment_metadata)
    matched_texts = lookup_join(texts, shared_segments, "doc", "inner")
    return _explode_segments(matched_texts.withColumn("at", lit(0)), col("segments"))


def _explode_segments(rows: DataFrame, segments: Column) -> DataFrame:
    """Explode ``data`` into one row per segment, with ``at`` as its offset in document ``doc``."""
    return rows.select("doc", "at", "data", inline(segments)).selectExpr(
        "doc",
        "at + offset AS at",
        "substring(data, INT(offset + 1), INT(n_bytes)) AS data",
        "anchor",
        "n_anchors",
    )


def _find_repeated_spans(strings: DataFrame, window: int) -> DataFrame:
    """Return the (``start``, ``end``) spans covered by repeated windows, per string ``name``."""
    n_bytes = strings.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = get_shuffle_partitions(strings.sparkSession)
    n_groups = n_tasks * max(1, math.ceil(n_bytes / GROUP_BYTES / n_tasks))
    sharded = strings.select(
        pmod(xxhash64("anchor"), lit(n_groups)).cast("int").alias("group"),
        pmod(F.hash("name"), lit(SHARDS_PER_GROUP)).alias("shard"),
        struct("name", "n_bytes", "copies").alias("string"),
        "data",
    )
    return (
        sharded.repartition(n_tasks, "group", "shard")
        .groupBy("group", "shard")
        .applyInArrow(_build_shard_bwt, _SHARD_SCHEMA)
        .repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(
            lambda shards: _merge_shards_to_spans(shards, window),
            "name binary, start long, end long",
        )
    )


def _build_shard_bwt(shard: pa.Table) -> pa.Table:
    bwt = transform(shard["data"].combine_chunks())
    return pa.table(
        {
            "group": shard["group"][:1],
            "preceding": [bwt.preceding.tobytes()],
            "whole_rows": [bwt.whole_rows],
            "strings": build_list_array([len(shard)], shard["string"].combine_chunks()),
        }
    )


def _merge_shards_to_spans(shards: pa.Table, window: int) -> pa.Table:
    transforms = [
        BurrowsWheelerTransform(
            np.frombuffer(preceding.as_buffer(), np.uint8), whole_rows.values.to_numpy()
        )
        for preceding, whole_rows in zip(
            shards["preceding"], shards["whole_rows"], strict=True
        )
    ]
    digests, n_bytes, n_copies = shards["strings"].combine_chunks().flatten().flatten()
    merged = merge_transforms(transforms, window)
    intervals, string_idx, lengths = (
        column[merged.lengths >= window] for column in merged
    )
    is_repeated = np.bincount(intervals, n_copies.to_numpy()[string_idx])[intervals] > 1

    string_idx = string_idx[is_repeated].astype(np.int64)
    lengths = lengths[is_repeated]
    window_keys = np.sort(
        (string_idx << 32) | (n_bytes.to_numpy()[string_idx] - lengths)
    )
    run_starts = np.flatnonzero(
        run_start_mask(window_keys - np.arange(len(window_keys)))
    )
    starts = window_keys[run_starts] & 0xFFFFFFFF
    ends = starts + np.diff(run_starts, append=len(window_keys)) + (window - 1)
    return pa.table(
        {
            "name": digests.take(window_keys[run_starts] >> 32),
            "start": starts,
            "end": ends,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = unpack_binary(texts)
    text_idx, _ = expand_runs(list_lengths(spans))
    # Sorting starts and ends independently preserves the union of the spans.
    starts, ends = np.sort(np.stack(spans.flatten().flatten()) + offsets[text_idx])
    is_new_span = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    coverage_deltas = np.zeros(len(data) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[ends] -= 1
    kept_bytes = data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
    n_kept = np.diff(offsets) - np.bincount(text_idx, ends - starts, len(texts)).astype(
        np.int64
    )
    bounds = [starts - offsets[text_idx], ends - offsets[text_idx]]
    removed = pa.StructArray.from_arrays(bounds, ["start", "end"])
    n_spans = np.bincount(text_idx, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [
            build_list_array(n_spans, removed),
            pack_binary(kept_bytes, counts_to_offsets(n_kept)),
        ],
        ["removed", "kept"],
    )

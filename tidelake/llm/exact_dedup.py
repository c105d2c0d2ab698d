"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits every group by the next chunk of bytes (the
radix digit). A document is resolved once it is the only member of its group or the group's texts
are exhausted. Equality is therefore established by comparing every byte, not by hashing.

Most documents are unique after the first pass and are not shuffled again. The chunk size grows on
each pass, so long duplicates need few passes. Groups are only counted, with map-side aggregation,
and joined to their counts, so a text can have any number of duplicates.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    substring,
    when,
)

from tidelake.functions.columns import quoted
from tidelake.llm.corpus import text_bytes
from tidelake.operators.joins import lookup_join, union_all
from tidelake.session import Scratch, checkpoint_to_parquet, shuffles_released

INITIAL_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 1 << 20
CHUNK_GROWTH_FACTOR = 16


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Group documents with byte-identical text and mark each group's largest ``doc_id`` as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and a
    ``carried`` struct of the columns in ``carry``. Null text is treated as empty, and null ids
    sort first. Identical rows count as duplicates, and exactly one row per group is kept even if
    several share the largest id. Empty input produces an empty result.
    """
    pending = docs.select(
        "doc_id",
        struct(*map(quoted, carry)).alias("carried"),
        lit(None).cast("long").alias("row_no"),
        lit(0).cast("long").alias("group"),
        text_bytes().alias("rest"),
    )
    resolved = []
    with shuffles_released(docs.sparkSession):
        for width in _iter_chunk_widths():
            refined = _refine_groups(pending, width)
            resolved.append(refined.filter(isnull("rest")))
            pending = refined.filter(isnotnull("rest")).select(*pending.columns)
            if pending.isEmpty():
                break
    return union_all(resolved).select(
        "doc_id", "keep_id", "group_size", "kept", "carried"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using :func:`find_exact_duplicates`, preserving all columns."""
    return (
        find_exact_duplicates(docs, carry=docs.columns)
        .filter("kept")
        .select("carried.*")
    )


def _iter_chunk_widths() -> Iterator[int]:
    width = INITIAL_CHUNK_BYTES
    while True:
        yield width
        width = min(width * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)


def _refine_groups(df: DataFrame, width: int) -> DataFrame:
    """Split each group by its next ``width`` bytes, setting ``rest`` to null for resolved rows.

    Group and row ids are assigned by the task that writes them, so they stay consistent on retry.
    """
    df = df.withColumns(
        {"digit": substring("rest", 1, width), "rest": substr("rest", lit(width + 1))}
    )
    candidate_groups = (
        df.groupBy("group", "digit")
        .agg(
            count("*").alias("size"), F.max(struct("doc_id", "row_no")).alias("keeper")
        )
        .filter("size > 1")
        .withColumn("subgroup", monotonically_increasing_id())
    )
    is_unique = isnull("subgroup")
    # Row ids are assigned in the first pass, so that pass cannot break ties between identical rows.
    is_exhausted = (length("digit") < width) & isnotnull("row_no")
    with Scratch() as scratch:
        refined = lookup_join(
            df, scratch.table(candidate_groups), ["group", "digit"]
        ).select(
            "doc_id",
            "carried",
            coalesce("row_no", monotonically_increasing_id()).alias("row_no"),
            col("subgroup").alias("group"),
            when(~is_unique & ~is_exhausted, col("rest")).alias("rest"),
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("row_no") == col("keeper.row_no"))).alias("kept"),
        )
        return checkpoint_to_parquet(refined)

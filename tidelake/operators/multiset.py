"""Multiset operations on tables, where duplicate rows are counted and nulls compare as equal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from tidelake.operators.joins import union_all

COPIES = "_copies"
COPIES_PER_CHUNK = 100_000


def expand_copies(counts: DataFrame, piece: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``_copies`` times and drop that column.

    To avoid skew, large counts are first split into chunks of at most ``piece`` and repartitioned.
    """
    copies = col(COPIES)
    chunks = (
        counts.filter(copies > piece)
        .withColumn("_skipped", explode(sequence(lit(0), copies - 1, lit(piece))))
        .repartition(
            counts.sparkSession.sparkContext.defaultParallelism, "_skipped", COPIES
        )
        .withColumn(COPIES, least(copies - col("_skipped"), lit(piece)))
        .drop("_skipped")
    )
    bounded_counts = counts.filter(copies.between(1, piece)).union(chunks)
    return bounded_counts.withColumn(COPIES, explode(sequence(lit(1), copies))).drop(
        COPIES
    )


def count_differences(
    tables: Mapping[str, DataFrame], fields: Sequence[str]
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables.

    ``tables`` maps the names of the two count columns to their DataFrames. A DataFrame may be
    pre-aggregated, with its counts in a ``_copies`` column.
    """
    left, right = tables
    counts = union_all(
        df.select(
            *fields, (col(COPIES) if COPIES in df.columns else lit(1)).alias(name)
        )
        for name, df in tables.items()
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in tables]
    return counts.groupBy(*fields).agg(*totals).filter(col(left) != col(right))

"""Approximate aggregations using mergeable sketches, with one pass and a fixed-size shuffle.

Distinct counts use theta sketches, whose result depends only on the set of values, not on their
frequency or order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tidelake.functions.columns import all_not_null, quoted

# Exact up to 2^14 values; beyond that the standard error is 0.8%.
SKETCH_SIZE_LOG2 = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# The count error is at most 3.5 / TRACKED_KEYS of the total row count.
TRACKED_KEYS = 4_000
# Number of intermediate tasks that merge per-partition sketches before the final single-task merge.
MERGING_TASKS = 256


def approx_distinct_per_step(
    df: DataFrame, group_col: str, step_col: str, value_col: str
) -> DataFrame:
    """Return ``n_rows`` and approximate distinct counts per group and step.

    ``in_step`` covers the current step only, and ``so_far`` is cumulative.
    """
    step_sketches = df.groupBy(group_col, step_col).agg(
        count("*").alias("n_rows"), _sketch(value_col).alias("_sketch")
    )
    cumulative_sketch = _union_sketches(col("_sketch")).over(
        Window.partitionBy(group_col).orderBy(step_col)
    )
    return step_sketches.withColumns(
        {
            "in_step": theta_sketch_estimate("_sketch"),
            "so_far": theta_sketch_estimate(cumulative_sketch),
        }
    ).drop("_sketch")


def approx_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, spans: Sequence[int]
) -> DataFrame:
    """Estimate ``distinct_<n>d``, the distinct count over the n days ending on each date with data."""
    daily_sketches = (
        df.filter(all_not_null(date_col, value_col))
        .groupBy(date_col)
        .agg(_sketch(value_col).alias("_sketch"))
    )
    day_offset = col("_age")
    estimates = [
        theta_sketch_estimate(
            _union_sketches(when(day_offset < n, col("_sketch")))
        ).alias(f"distinct_{n}d")
        for n in spans
    ]
    return (
        daily_sketches.withColumn(
            "_age", explode(sequence(lit(0), lit(max(spans) - 1)))
        )
        .groupBy(date_add(date_col, day_offset).alias(date_col))
        .agg(F.min(day_offset).alias("_age"), *estimates)
        .filter(day_offset == 0)
        .drop("_age")
    )


def approx_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile and non-null count (``n_rows``) per group and ``pct``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy(group_col).agg(
        count(value_col).alias("n_rows"),
        percentile_approx(value_col, quantiles, QUANTILE_ACCURACY).alias("_values"),
    )
    percentile_values = explode(map_from_arrays(lit(list(percentiles)), "_values"))
    return summary.select(
        group_col, "n_rows", percentile_values.alias("pct", value_col)
    )


def find_heavy_hitters(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Find keys whose estimated ``n_rows`` is at least ``min_fraction`` of ``n_total``.

    ``n_total`` is the number of rows with a non-null key.
    """
    partial_sketches = (
        df.filter(all_not_null(key))
        .groupBy(spark_partition_id() % MERGING_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate({quoted(key)}, {TRACKED_KEYS})").alias(
                "_sketch"
            ),
            count("*").alias("n_total"),
        )
    )
    combine_sql = f"approx_top_k_combine(_sketch, {TRACKED_KEYS})"
    summary = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate({combine_sql}, {int(1 / min_fraction) + 1})"
        ).alias("_top"),
        F.sum("n_total").alias("n_total"),
    )
    key_counts = summary.select(inline("_top"), "n_total").toDF(
        key, "n_rows", "n_total"
    )
    return key_counts.filter(col("n_rows") >= col("n_total") * min_fraction)


def _sketch(value_col: str) -> Column:
    # Hash the values first because sketches ignore empty strings.
    return theta_sketch_agg(
        when(isnotnull(value_col), xxhash64(value_col)), SKETCH_SIZE_LOG2
    )


def _union_sketches(sketch: Column) -> Column:
    return theta_union_agg(sketch, SKETCH_SIZE_LOG2)

"""Approximate aggregations for sizing and monitoring the ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tidelake.functions.times import seconds_between
from tidelake.operators.joins import union_all
from tidelake.operators.sketches import (
    approx_distinct_per_step,
    find_heavy_hitters,
    approx_percentiles,
    approx_rolling_distinct,
)
from tidelake.queries.extracts import (
    CUSTOMERS,
    SOURCE_TABLES,
    TRANSACTIONS,
    Extracts,
    get_key_column,
)

# Midway between 1% of the changes, which must be reported, and 0.5%, which must not.
HOT_KEY_THRESHOLD = 0.0075


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys, per batch and cumulatively."""
    extracts = Extracts(spark, data_dir)
    keys_df = union_all(
        extracts.changes(table).select(
            lit(table).alias("table_name"),
            "batch_no",
            col(get_key_column(table)).alias("key"),
        )
        for table in SOURCE_TABLES
    )
    estimates_df = approx_distinct_per_step(keys_df, "table_name", "batch_no", "key")
    return estimates_df.toDF(
        "table_name", "batch_no", "n_changes", "keys_in_batch", "keys_so_far"
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival lag of customer changes per batch."""
    changes_df = Extracts(spark, data_dir).changes(CUSTOMERS)
    lags_df = changes_df.withColumn(
        "lag_seconds", seconds_between("dtatualizacao", "arrived_at")
    )
    return approx_percentiles(lags_df, "batch_no", "lag_seconds", [50, 90, 99]).select(
        "batch_no", "pct", col("n_rows").alias("n_changes"), "lag_seconds"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for roughly 1% or more of the changes."""
    hot_keys_df = find_heavy_hitters(
        Extracts(spark, data_dir).changes(CUSTOMERS), "idcliente", HOT_KEY_THRESHOLD
    )
    return hot_keys_df.withColumnRenamed("n_rows", "n_changes")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transacting customers per day and over trailing 7- and 28-day windows."""
    transactions_df = Extracts(spark, data_dir).snapshot(TRANSACTIONS)
    dated_df = transactions_df.withColumn("day", to_date("dtcriacao"))
    active_counts_df = approx_rolling_distinct(
        dated_df, "day", "idcliente", spans=[1, 7, 28]
    )
    return active_counts_df.toDF(
        "activity_date", "active_1d", "active_7d", "active_28d"
    )

"""Profile snapshots before loading: column statistics and key violations that affect merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructField, TimestampNTZType

# Values are unpivoted into one field per type, so a single aggregation covers all columns.
_PROFILE_TYPES = {"text": "string", "number": "bigint", "time": "timestamp_ntz"}


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Find null keys (never matched by a merge) and duplicate keys (matched more than once)."""
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    violation_type = (
        when(isnull("row_key"), "null_key")
        .when(col("n_variants") == 1, "copies")
        .otherwise("conflict")
    )
    return (
        distinct_rows.groupBy(col(key).alias("row_key"))
        .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_variants"))
        .filter("row_key IS NULL OR n_rows > 1")
        .select("row_key", violation_type.alias("problem"), "n_rows", "n_variants")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts and min/max per column in one scan, using length for text min/max."""
    unpivoted = inline(array(*map(_cell, df.schema)))
    value_counts = (
        df.select(unpivoted)
        .groupBy("column_name", *_PROFILE_TYPES)
        .agg(count("*").alias("n"))
    )
    # Add a zero-count row per column so that an empty table is still profiled.
    column_names = explode(lit([name.lower() for name in df.columns])).alias(
        "column_name"
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        column_names, lit(0).alias("n")
    )

    is_null = isnull("text") & isnull("number") & isnull("time")
    number_or_length = coalesce("number", length("text"))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(is_null, col("n"))).alias("n_nulls"),
            count_if(~is_null).alias("n_distinct"),
            F.max(when(is_null, 0).otherwise(col("n"))).alias("top_count"),
            F.min(number_or_length).alias("min_number"),
            F.max(number_or_length).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def _cell(field: StructField) -> Column:
    field_category = "text"
    if isinstance(field.dataType, IntegralType):
        field_category = "number"
    elif isinstance(field.dataType, TimestampNTZType):
        field_category = "time"
    typed_values = [
        (col(field.name) if category == field_category else lit(None))
        .cast(data_type)
        .alias(category)
        for category, data_type in _PROFILE_TYPES.items()
    ]
    return struct(lit(field.name.lower()).alias("column_name"), *typed_values)

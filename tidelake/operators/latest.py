"""Deduplicate rows by key, keeping the latest or earliest."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tidelake.functions.columns import (
    ColumnNames,
    as_column_names,
    quoted,
    exclude_names,
)

OrderColumns = Sequence[str | Column]


def latest_per_key(
    df: DataFrame, key: ColumnNames, order_by: OrderColumns
) -> DataFrame:
    """Return the latest row per key according to ``order_by``; nulls sort lowest.

    Null keys form one group. Ties are broken by the highest remaining values, left to right, so
    task retries are deterministic. Using an aggregate instead of a window means each map task
    shuffles at most one row per key, even for skewed keys.
    """
    return _deduplicate_by_key(df, as_column_names(key), order_by, F.max)


def earliest_per_key(
    df: DataFrame, key: ColumnNames, order_by: OrderColumns
) -> DataFrame:
    """Return the earliest row per key according to ``order_by``; see :func:`latest_per_key`."""
    return _deduplicate_by_key(df, as_column_names(key), order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: OrderColumns,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = []
    remaining_cols = exclude_names(df.columns, key)
    for i, column in enumerate(order_by):
        if isinstance(column, Column):
            sort_cols.append(column.alias(f"_rank_{i}"))
        elif column.lower() in map(str.lower, remaining_cols):
            sort_cols.append(quoted(column))
            remaining_cols = exclude_names(remaining_cols, [column])
        else:
            sort_cols.append(col(quoted(column)).alias(f"_rank_{i}"))
    key_cols = [quoted(name) for name in key]
    selected_row = agg_func(struct(*sort_cols, *map(quoted, remaining_cols))).alias(
        "_winner"
    )
    deduplicated = (
        df.groupBy(*key_cols).agg(selected_row).selectExpr(*key_cols, "_winner.*")
    )
    return deduplicated.selectExpr(*map(quoted, df.columns))

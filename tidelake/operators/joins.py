"""Skew-tolerant joins and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, isnull, when

from tidelake.functions.columns import (
    ColumnNames,
    all_not_null,
    as_column_names,
    quoted,
)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: ColumnNames,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` on ``key``.

    Adaptive query execution splits a skewed partition only if both join sides read directly from
    a shuffle. ``lookup_df`` is usually aggregated on the key, and a plain equi-join would reuse its
    partitioning, leaving the hot key in one task. A null-safe comparison is partitioned differently
    and so keeps the join splittable. Spark broadcasts ``lookup_df`` instead if it is small enough.
    """
    key_aliases = {name: f"_entry_{i}" for i, name in enumerate(as_column_names(key))}
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(*key_aliases))
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(lookup_df, expr(join_condition), how).drop(*key_aliases.values())


def find_orphans(
    df: DataFrame, foreign_key: str, parents: DataFrame, former_parents: DataFrame
) -> DataFrame:
    """Return the rows whose ``foreign_key`` has no match in ``parents``, with a ``reason`` column.

    A missing parent is reported as deleted if it is in ``former_parents``, otherwise as unknown.
    """
    parent_keys = union_all(
        [
            parents.selectExpr(foreign_key, "true AS _alive"),
            former_parents.select(foreign_key),
        ]
    )
    parent_keys = parent_keys.groupBy(foreign_key).agg(
        (count("_alive") > 0).alias("_alive")
    )
    reason = (
        when(isnull(foreign_key), "null_reference")
        .when(isnotnull("_alive"), "parent_deleted")
        .otherwise("parent_unknown")
    )
    unmatched = lookup_join(df, parent_keys, foreign_key).filter("_alive IS NOT TRUE")
    return unmatched.select(*df.columns, reason.alias("reason"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Frequent itemset mining for market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size, sort_array

from tidelake.functions.columns import all_not_null
from tidelake.session import checkpoint_to_parquet


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Find all itemsets of two or more items that meet both ``min_baskets`` and ``min_support``.

    Returns the sorted ``items``, ``n_baskets`` and ``support``. Items are collected into sets with
    map-side aggregation, so a basket never exceeds the catalogue size regardless of its row count.
    """
    baskets = checkpoint_to_parquet(
        df.filter(all_not_null(basket_col, item_col))
        .groupBy(basket_col)
        .agg(collect_set(item_col).alias("items"))
        .select("items")
    )
    n_baskets = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(n_baskets * min_support))
    # FPGrowth multiplies the support by the basket count and rounds up. Subtract 0.5 so that
    # floating-point error cannot raise the threshold by one.
    support = min((min_count - 0.5) / n_baskets, 1.0)
    n_partitions = max(
        baskets.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    itemsets = (
        FPGrowth(minSupport=support, numPartitions=n_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        sort_array("items").alias("items"),
        col("freq").alias("n_baskets"),
        (col("freq") / n_baskets).alias("support"),
    )

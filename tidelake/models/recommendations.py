"""Recommend products a customer has not bought, using implicit-feedback matrix factorisation.

Only candidates are scored: best sellers, and products frequently bought with a customer's top
products. The candidate count scales with purchases rather than customers times products.
"""

import math
from functools import reduce
from operator import add

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log1p, row_number, sequence

from tidelake.functions.columns import all_not_null
from tidelake.operators.joins import lookup_join
from tidelake.operators.running import running_sum, with_running_aggregates
from tidelake.session import Scratch, checkpoint_to_parquet, get_shuffle_partitions

RANK = 10
MAX_ITERATIONS = 6
REGULARISATION = 0.1
CONFIDENCE = 5.0
PURCHASES_PER_BLOCK = 500_000
CANDIDATES_PER_TASK = 1_000_000
# Candidate counts per customer: unpurchased best sellers, neighbours per favourite, and favourites.
N_BEST_SELLERS = 20
N_NEIGHBOURS = 20
N_FAVOURITES = 10
DECIMALS = 6


def recommend(
    purchases: DataFrame, customer_col: str, product_col: str, top_n: int
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products with rank (``place``) and ``score``.

    Product IDs must be integers. Only products that occur in ``purchases`` are recommended.
    """
    counts = checkpoint_to_parquet(
        purchases.filter(all_not_null(customer_col, product_col))
        .groupBy(col(customer_col).alias("customer"), col(product_col).alias("item"))
        .count()
    )
    n_purchases = counts.count()
    output_cols = (customer_col, "place", product_col, "score")
    if not n_purchases:
        return counts.selectExpr("customer", "1", "item", "0D").toDF(*output_cols)

    # ALS requires 32-bit IDs, so assign each customer an integer index.
    customers = counts.groupBy("customer").agg(count("*").alias("n_owned"))
    users = _with_row_number(customers, "user", "customer")
    owned_items = checkpoint_to_parquet(
        lookup_join(counts, users, "customer", "inner").select("user", "item", "count")
    )
    n_blocks = max(2, math.ceil(n_purchases / PURCHASES_PER_BLOCK))
    model = ALS(
        rank=RANK,
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=0,
    ).fit(owned_items.withColumn("rating", log1p("count")))

    n_popular = max(top_n, N_BEST_SELLERS)
    candidates = _best_seller_candidates(owned_items, users, n_popular).union(
        _cooccurrence_candidates(owned_items)
    )
    max_rows = n_popular * users.count() + (N_NEIGHBOURS + 2) * n_purchases
    unowned_items = _exclude_owned_items(
        candidates, owned_items, math.ceil(max_rows / CANDIDATES_PER_TASK)
    )
    recommendations = _top(
        _score_pairs(unowned_items, model), "user", col("score"), top_n
    )
    result = lookup_join(recommendations, users, "user", "inner").select(
        "customer", "place", "item", "score"
    )
    return result.toDF(*output_cols)


def _best_seller_candidates(
    owned_items: DataFrame, users: DataFrame, n_unowned: int
) -> DataFrame:
    """Return enough best sellers per user to leave ``n_unowned`` after excluding owned items."""
    popularity = owned_items.groupBy("item").agg((-count("*")).alias("fewer_buyers"))
    ranked_items = _with_row_number(popularity, "position", "fewer_buyers", "item")
    positions = explode(sequence(lit(1), col("n_owned") + n_unowned)).alias("position")
    user_positions = users.select("user", positions)
    return lookup_join(user_positions, ranked_items, "position", "inner").select(
        "user", "item"
    )


def _cooccurrence_candidates(owned_items: DataFrame) -> DataFrame:
    """Return, per user, the items that co-occur most with their top items in users' top lists."""
    top_items = _top(owned_items, "user", col("count"), N_FAVOURITES).select(
        "user", "item"
    )
    seeds = top_items.withColumnRenamed("item", "seed")
    cooccurrences = (
        seeds.join(top_items, "user")
        .filter("seed <> item")
        .groupBy("seed", "item")
        .count()
    )
    neighbours = _top(cooccurrences, "seed", col("count"), N_NEIGHBOURS)
    return lookup_join(seeds, neighbours, "seed", "inner").select("user", "item")


def _exclude_owned_items(
    candidates: DataFrame, owned_items: DataFrame, min_partitions: int
) -> DataFrame:
    """Return distinct unowned candidates, repartitioned by user into at least ``min_partitions``.

    Spark would size its tasks by the input rows, which the candidates far outnumber.
    Partitioning by user also lets them be scored and ranked without another shuffle.
    """
    combined = candidates.withColumn("count", lit(0)).unionByName(owned_items)
    partitioned = combined.repartition(
        max(min_partitions, get_shuffle_partitions(combined.sparkSession)), "user"
    )
    counts = partitioned.groupBy("user", "item").agg(F.max("count").alias("count"))
    return counts.filter("count = 0").drop("count")


def _score_pairs(pairs: DataFrame, model: ALSModel) -> DataFrame:
    """Add the model's ``score``. Avoids ``ALSModel.transform``, which shuffles all pairs by item."""
    user_factors = model.userFactors.toDF("user", "taste")
    item_factors = checkpoint_to_parquet(model.itemFactors.toDF("item", "traits"))
    dot_product = reduce(
        add, (col("taste")[i] * col("traits")[i] for i in range(model.rank))
    )
    factors = lookup_join(
        pairs.join(user_factors.hint("shuffle_hash"), "user"),
        item_factors,
        "item",
        "inner",
    )
    return factors.select(
        *pairs.columns, F.round(dot_product.cast("double"), DECIMALS).alias("score")
    )


def _top(rows: DataFrame, group: str, score: Column, n: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(group).orderBy(score.desc(), "item"))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def _with_row_number(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition."""
    aggregates = {name: running_sum(lit(1))}
    with Scratch() as scratch:
        single_group = scratch.table(rows).withColumn("_all", lit(0))
        return checkpoint_to_parquet(
            with_running_aggregates(single_group, "_all", order, aggregates).drop(
                "_all"
            )
        )

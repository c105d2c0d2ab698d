"""Customer analytics: market basket analysis, segmentation, churn and recommendations."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    datediff,
    lit,
    size,
    to_date,
)

from tidelake.functions.columns import all_not_null
from tidelake.models.baskets import find_frequent_itemsets
from tidelake.models.churn import predict_churn
from tidelake.models.recommendations import recommend
from tidelake.models.segments import with_segments
from tidelake.queries.extracts import PRODUCT_LINES, TRANSACTIONS, Extracts

# Models are trained on data before this date; later data is held out for evaluation.
CUTOFF = date(2025, 5, 1)
CHURN_DAYS = 60
N_SEGMENTS = 5
N_OFFERS = 5


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets with at least three transactions and 0.1% support."""
    lines_df = Extracts(spark, data_dir).snapshot(PRODUCT_LINES)
    itemsets_df = find_frequent_itemsets(
        lines_df, "idtransacao", "idproduto", 3, Fraction(1, 1000)
    )
    return itemsets_df.select(
        array_join(col("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        "n_baskets",
        "support",
    )


FREQUENT_PRODUCT_SETS_SQL = """
    WITH RECURSIVE
    items AS MATERIALIZED (
        SELECT DISTINCT idtransacao, idproduto, count(DISTINCT idtransacao) OVER () AS n_all
        FROM transacao_produto_full WHERE idtransacao IS NOT NULL AND idproduto IS NOT NULL),
    contained AS (
        SELECT idtransacao, [idproduto] AS members, n_all FROM items
        UNION ALL
        SELECT idtransacao, members || [idproduto] AS grown, items.n_all
        FROM contained JOIN items USING (idtransacao) WHERE idproduto > members[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) * 1000 >= greatest(3000, items.n_all))
    SELECT array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size,
           count(*) AS n_baskets, count(*) / n_all AS support
    FROM contained WHERE len(members) > 1 GROUP BY members, n_all"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and points volume (RFM)."""
    transactions_df = Extracts(spark, data_dir).snapshot(TRANSACTIONS)
    transactions_df = transactions_df.filter(all_not_null("idcliente", "dtcriacao"))
    latest_date = F.max(to_date("dtcriacao"))
    as_of_date = lit(transactions_df.agg(latest_date).first()[0]).cast("date")
    points = coalesce(col("qtdepontos").cast("bigint"), lit(0))
    rfm_df = (
        transactions_df.distinct()
        .groupBy(col("idcliente").alias("idcustomer"))
        .agg(
            datediff(as_of_date, latest_date).alias("recency_days"),
            count("*").alias("n_transactions"),
            F.sum(F.abs(points)).alias("points_moved"),
        )
    )
    return with_segments(rfm_df, rfm_df.columns[1:], N_SEGMENTS)


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of not transacting in the 60 days from ``cutoff``."""
    transactions_df = Extracts(spark, data_dir).snapshot(TRANSACTIONS)
    scores_df = predict_churn(
        transactions_df, "idcliente", "dtcriacao", cutoff, CHURN_DAYS
    )
    return scores_df.withColumnRenamed("idcliente", "idcustomer")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five new products per customer, based on purchases before ``cutoff``."""
    extracts = Extracts(spark, data_dir)
    training_df = extracts.snapshot(TRANSACTIONS).filter(to_date("dtcriacao") < cutoff)
    buyers_df = training_df.select("idtransacao", col("idcliente").alias("idcustomer"))
    lines_df = extracts.snapshot(PRODUCT_LINES).select(
        "idtransacao", col("idproduto").alias("idproduct")
    )
    purchases_df = buyers_df.distinct().join(lines_df.distinct(), "idtransacao")
    return recommend(purchases_df, "idcustomer", "idproduct", N_OFFERS)

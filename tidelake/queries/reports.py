"""Reports on customers, points and products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tidelake.functions.changes import OP, has_known_op
from tidelake.functions.columns import all_not_null
from tidelake.functions.times import month_start
from tidelake.operators.components import connected_components, build_edges_by_key
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.latest import latest_per_key
from tidelake.operators.running import as_of_join, running_sum, with_running_aggregates
from tidelake.queries import sql
from tidelake.queries.extracts import CUSTOMERS, PRODUCT_LINES, TRANSACTIONS, Extracts

TOP_PRODUCTS = 10


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with activity, points earned and spent, and favourite product."""
    extracts = Extracts(spark, data_dir)
    customers = extracts.snapshot(CUSTOMERS).select("idcliente").dropna().distinct()
    transactions = extracts.snapshot(TRANSACTIONS)
    points = col("qtdepontos").cast("bigint")
    zero = lit(0)
    activity = (
        transactions.distinct()
        .groupBy("idcliente")
        .agg(
            count("*").alias("n_transactions"),
            F.sum(greatest(points, zero)).alias("points_earned"),
            F.sum(greatest(-points, zero)).alias("points_spent"),
            F.min("dtcriacao").alias("first_at"),
            F.max("dtcriacao").alias("last_at"),
        )
    )
    line_counts = (
        _distinct_product_lines(extracts).groupBy("idtransacao", "idproduto").count()
    )
    line_count_desc = struct(-col("n_lines"), "idproduto")
    product_stats = (
        line_counts.join(
            transactions.select("idtransacao", "idcliente").distinct(), "idtransacao"
        )
        .groupBy("idcliente", "idproduto")
        .agg(F.sum("count").alias("n_lines"))
        .groupBy("idcliente")
        .agg(
            count("*").alias("n_products"),
            min_by("idproduto", line_count_desc).alias("favourite_product"),
        )
    )
    return (
        customers.join(activity, "idcliente", "left")
        .join(product_stats, "idcliente", "left")
        .fillna(0, ["n_transactions", "points_earned", "points_spent", "n_products"])
        .withColumnRenamed("idcliente", "idcustomer")
    )


CUSTOMER_SUMMARY_SQL = """
    SELECT idcliente AS idcustomer, activity.*, products.*
    FROM (SELECT DISTINCT idcliente FROM clientes_full WHERE idcliente IS NOT NULL) c,
    LATERAL (
        SELECT count(*) AS n_transactions,
               coalesce(sum(qtdepontos) FILTER (qtdepontos > 0), 0)::BIGINT AS points_earned,
               coalesce(-sum(qtdepontos) FILTER (qtdepontos < 0), 0)::BIGINT AS points_spent,
               min(dtcriacao) AS first_at, max(dtcriacao) AS last_at
        FROM (SELECT DISTINCT * FROM transacoes_full) t WHERE t.idcliente = c.idcliente) activity,
    LATERAL (
        SELECT count(*) AS n_products,
               first(idproduto ORDER BY n DESC, idproduto) AS favourite_product
        FROM (SELECT idcliente, idproduto, count(*) AS n
              FROM (SELECT DISTINCT * FROM transacao_produto_full WHERE idproduto IS NOT NULL)
              JOIN (SELECT DISTINCT idtransacao, idcliente FROM transacoes_full) USING (idtransacao)
              GROUP BY ALL) p
        WHERE p.idcliente = c.idcliente) products"""


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the customer's running points balance."""
    transactions = (
        Extracts(spark, data_dir).snapshot(TRANSACTIONS).drop("descsistemaorigem")
    )
    transactions = transactions.filter(
        all_not_null("idtransacao", "idcliente", "dtcriacao")
    )
    entries = latest_per_key(
        transactions, "idtransacao", ["dtcriacao", "qtdepontos", "idcliente"]
    )
    column_names = "idtransaction", "idcustomer", "datecreate", "amountpoints"
    return with_running_aggregates(
        entries.toDF(*column_names),
        group="idcustomer",
        order=["datecreate", "idtransaction"],
        columns={
            "entry_no": running_sum(lit(1)),
            "running_points": running_sum(col("amountpoints")),
        },
        like=transactions.toDF(*column_names),
    )


_COMPLETE_TRANSACTIONS = """(
    FROM transacoes_full
    WHERE idtransacao IS NOT NULL AND idcliente IS NOT NULL AND dtcriacao IS NOT NULL)"""
POINTS_LEDGER_SQL = f"""
    SELECT idtransacao AS idtransaction, idcliente AS idcustomer, dtcriacao AS datecreate,
           qtdepontos AS amountpoints, row_number() OVER account AS entry_no,
           coalesce(sum(qtdepontos) OVER account, 0)::BIGINT AS running_points
    FROM {sql.greatest(
        _COMPLETE_TRANSACTIONS, "idtransacao", ["dtcriacao", "qtdepontos", "idcliente"]
    )}
    WINDOW account AS (PARTITION BY idcliente ORDER BY dtcriacao, idtransacao)"""


def transactions_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inserted transaction with the customer's balance as of the transaction time."""
    extracts = Extracts(spark, data_dir)
    inserts = extracts.changes(TRANSACTIONS).filter(col(OP) == "I")
    inserts = inserts.select("change_seq", "idtransacao", "idcliente", "dtcriacao")
    state_cols = ["idcliente", "dtatualizacao", "qtdepontos"]
    snapshot = extracts.snapshot(CUSTOMERS).select(*state_cols).distinct()
    changes = (
        extracts.changes(CUSTOMERS)
        .filter(has_known_op())
        .select(*state_cols, "change_seq", OP)
    )
    # Snapshot rows have no sequence number, so a change with the same timestamp takes precedence.
    order = ["dtatualizacao", "change_seq", "qtdepontos"]
    joined = as_of_join(
        inserts, union_all([snapshot, changes]), "idcliente", "dtcriacao", order
    )
    is_deleted = col("state.op").eqNullSafe("D")
    status = (
        when(isnull("state"), "unknown").when(is_deleted, "deleted").otherwise("known")
    )
    return joined.select(
        *inserts.columns,
        status.alias("status"),
        col("state.dtatualizacao").alias("state_at"),
        when(~is_deleted, col("state.qtdepontos")).alias("balance"),
    )


TRANSACTIONS_WITH_CUSTOMER_AS_OF_SQL = """
    SELECT t.change_seq, t.idtransacao, t.idcliente, t.dtcriacao,
           CASE WHEN s.idcliente IS NULL THEN 'unknown'
                WHEN s.op = 'D' THEN 'deleted' ELSE 'known' END AS status,
           s.dtatualizacao AS state_at, if(status = 'known', s.qtdepontos, NULL) AS balance
    FROM transacoes_cdc t
    LEFT JOIN (FROM clientes_full
               UNION ALL BY NAME FROM clientes_cdc WHERE op IN ('I', 'U', 'D')) s
    ON s.idcliente = t.idcliente AND s.dtatualizacao <= t.dtcriacao
    WHERE t.op = 'I'
    QUALIFY row_number() OVER (
        PARTITION BY t.change_seq
        ORDER BY s.dtatualizacao DESC, s.change_seq DESC NULLS LAST, s.qtdepontos DESC NULLS LAST
    ) = 1"""


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity for each month."""
    extracts = Extracts(spark, data_dir)
    transaction_months = (
        extracts.snapshot(TRANSACTIONS)
        .filter(all_not_null("dtcriacao"))
        .groupBy("idtransacao")
        .agg(F.max(month_start("dtcriacao")).alias("month_start"))
    )
    quantity = col("qtdeproduto").cast("bigint")
    zero = lit(0)
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("quantity"), "idproduct"
    )
    return (
        lookup_join(
            _distinct_product_lines(extracts),
            transaction_months,
            "idtransacao",
            "inner",
        )
        .groupBy("month_start", col("idproduto").alias("idproduct"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(coalesce(quantity, zero)).alias("quantity"),
            F.sum(coalesce(quantity * col("vlproduto"), zero)).alias("points"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TOP_PRODUCTS)
        .select("month_start", "place", "idproduct", "n_lines", "quantity", "points")
    )


TOP_PRODUCTS_MONTHLY_SQL = f"""
    WITH sold AS (
        SELECT date_trunc('month', latest)::DATE AS month_start, idproduto AS idproduct,
               count(*) AS n_lines, coalesce(sum(qtdeproduto), 0)::BIGINT AS quantity,
               coalesce(sum(qtdeproduto::BIGINT * vlproduto), 0)::BIGINT AS points
        FROM (SELECT DISTINCT * FROM transacao_produto_full)
        JOIN (SELECT idtransacao, max(dtcriacao) AS latest FROM transacoes_full GROUP BY ALL)
        USING (idtransacao)
        WHERE idproduto IS NOT NULL AND latest IS NOT NULL GROUP BY ALL)
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY quantity DESC, idproduct))::INTEGER
               AS place,
           idproduct, n_lines, quantity, points
    FROM sold QUALIFY place <= {TOP_PRODUCTS}"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort that transacts in each month from signup on."""
    extracts = Extracts(spark, data_dir)
    has_customer_and_date = all_not_null("idcliente", "dtcriacao")
    customer_cohorts = (
        extracts.snapshot(CUSTOMERS)
        .filter(has_customer_and_date)
        .groupBy("idcliente")
        .agg(F.min(month_start("dtcriacao")).alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = (
        extracts.snapshot(TRANSACTIONS)
        .filter(has_customer_and_date)
        .select("idcliente", month_start("dtcriacao").alias("month"))
        .distinct()
    )
    months_since = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        active_months.join(customer_cohorts, "idcliente")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "n_active")
        .withColumn("active_share", col("n_active") / col("cohort_size"))
    )


COHORT_RETENTION_SQL = """
    WITH members AS (
        SELECT idcliente, date_trunc('month', min(dtcriacao))::DATE AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM clientes_full WHERE idcliente IS NOT NULL GROUP BY idcliente)
    SELECT cohort_month, date_diff('month', cohort_month, dtcriacao)::INTEGER AS months_since,
           cohort_size, count(DISTINCT idcliente) AS n_active,
           n_active / cohort_size AS active_share
    FROM members JOIN transacoes_full USING (idcliente)
    WHERE dtcriacao >= cohort_month GROUP BY cohort_month, months_since, cohort_size"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by reassigned transactions (duplicate accounts or points transfers)."""
    extracts = Extracts(spark, data_dir)
    txn_history = union_all(
        [extracts.snapshot(TRANSACTIONS), extracts.changes(TRANSACTIONS)]
    )
    edges = build_edges_by_key(txn_history, node="idcliente", shared="idtransacao")
    return connected_components(edges).withColumnRenamed("node", "idcliente")


LINKED_ACCOUNTS_SQL = """
    WITH RECURSIVE
    mentions AS (
        SELECT idtransacao, idcliente FROM transacoes_full
        UNION SELECT idtransacao, idcliente FROM transacoes_cdc),
    links AS MATERIALIZED (
        SELECT DISTINCT a.idcliente, b.idcliente AS other
        FROM mentions a JOIN mentions b USING (idtransacao) WHERE a.idcliente <> b.idcliente),
    reached(idcliente, origin) AS (
        SELECT DISTINCT idcliente, idcliente FROM links
        UNION
        SELECT other, origin FROM reached JOIN links USING (idcliente) WHERE origin < other)
    SELECT idcliente, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM reached GROUP BY idcliente"""


def _distinct_product_lines(extracts: Extracts) -> DataFrame:
    lines = extracts.snapshot(PRODUCT_LINES)
    return lines.filter(all_not_null("idtransacao", "idproduto")).distinct()

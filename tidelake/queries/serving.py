"""Serving queries: SQL on catalog tables, change feed subscriptions and gold reports."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, create_map, explode, lit, to_date

from tidelake.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    OP,
    row_count_delta,
)
from tidelake.functions.columns import all_not_null
from tidelake.functions.times import month_start
from tidelake.operators.merge import change_file_rules
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    PRODUCT_LINES,
    SOURCE_TABLES,
    TRANSACTIONS,
    TYPED_JOB,
    Extracts,
)
from tidelake.queries.streams import replay_in_two_steps, silver_view
from tidelake.sources.deliveries import BATCH, deliver_batches
from tidelake.streaming.silver import SilverMode
from tidelake.streaming.subscription import Subscription
from tidelake.streaming.totals import IncrementalTotals
from tidelake.streaming.views import JoinedView

ACTIVITY_BY_SYSTEM = """
    WITH booked AS (
        SELECT systemoccurredtransaction, idtransaction, idcustomer, amountpoints
        FROM silver.transactions WHERE idtransaction IS NOT NULL),
    lines AS (
        SELECT idtransaction, count(*) AS n_lines FROM silver.product_transaction
        WHERE idproducttransaction IS NOT NULL GROUP BY idtransaction),
    parts (systemoccurredtransaction, n_transactions, total_points, n_customers, n_lines) AS (
        SELECT systemoccurredtransaction, 1, coalesce(amountpoints, 0), 0, 0 FROM booked
        UNION ALL
        SELECT systemoccurredtransaction, 0, 0, 1, 0
        FROM (SELECT DISTINCT systemoccurredtransaction, idcustomer FROM booked)
        LEFT SEMI JOIN silver.customers USING (idcustomer)
        UNION ALL
        SELECT systemoccurredtransaction, 0, 0, 0, n_lines
        FROM (SELECT DISTINCT systemoccurredtransaction, idtransaction FROM booked)
        JOIN lines USING (idtransaction))
    SELECT systemoccurredtransaction, sum(n_transactions) AS n_transactions,
           sum(total_points) AS total_points, sum(n_customers) AS n_customers,
           sum(n_lines) AS n_lines
    FROM parts GROUP BY systemoccurredtransaction"""

# A catalog has one namespace per layer, so only one lakehouse can be published at a time.
_CATALOG_LOCK = Lock()


def silver_sql_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity per source system after each ingestion run, querying tables by name."""
    lake, deliveries = Extracts(spark, data_dir).as_typed_files(*SOURCE_TABLES)
    job = TYPED_JOB.with_silver_settings(mode=SilverMode.MIRROR)
    reports = lake.gold("activity")

    def build_report(batch_no: int) -> DataFrame:
        return spark.sql(ACTIVITY_BY_SYSTEM).select(lit(batch_no).alias(BATCH), "*")

    job.run_or_raise(lake)
    with _CATALOG_LOCK:
        lake.publish()
        reports.create_if_absent(build_report(0).schema)
        for batch_no in deliver_batches(*deliveries):
            job.run_or_raise(lake)
            reports.append(build_report(batch_no))
    return reports.read()


def _state_per_run_sql(table: str) -> str:
    count_sql = f"SELECT count(DISTINCT batch_no) FROM {table}_cdc WHERE batch_no <= runs.batch_no"
    return f"""(
        SELECT batch_no, {sql.fields(table)}
        FROM (SELECT batch_no, ({count_sql}) AS step FROM runs) JOIN {sql.bronze_steps(table)}
        USING (step) WHERE {sql.KEY[table]} IS NOT NULL)"""


SILVER_SQL_BY_NAME_SQL = f"""
    WITH runs AS (SELECT DISTINCT * FROM {sql.for_each_table("SELECT batch_no FROM {table}_cdc")}),
    customers AS MATERIALIZED {_state_per_run_sql(CUSTOMERS)},
    lines AS MATERIALIZED {_state_per_run_sql(PRODUCT_LINES)},
    transactions AS (
        SELECT *, row_number() OVER (PARTITION BY batch_no, descsistemaorigem, idtransacao) AS nth,
               idcliente IN (SELECT idcliente FROM customers WHERE batch_no = t.batch_no) AS known,
               (SELECT count(*) FROM lines
                WHERE batch_no = t.batch_no AND idtransacao = t.idtransacao) AS n_lines
        FROM {_state_per_run_sql(TRANSACTIONS)} t)
    SELECT batch_no, descsistemaorigem AS systemoccurredtransaction, count(*) AS n_transactions,
           sum(coalesce(qtdepontos, 0))::BIGINT AS total_points,
           count(DISTINCT idcliente) FILTER (known) AS n_customers,
           (sum(n_lines) FILTER (nth = 1))::BIGINT AS n_lines
    FROM transactions GROUP BY ALL"""


def change_feed_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to product line changes after batch 2 and return the sink with points deltas."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    change_log = extracts.change_log(PRODUCT_LINES)
    table = lake.bronze(PRODUCT_LINES)
    rules = change_file_rules(change_log.key)
    subscription = Subscription(table, f"{lake.root}/subscription")
    sink = f"{lake.root}/sink"
    points = row_count_delta() * col("qtdeproduto") * col("vlproduto")

    def run_subscriber() -> DataFrame:
        stream = (
            subscription.stream()
            .drop(OP, COMMIT_TIMESTAMP)
            .withColumn("points_delta", points)
        )
        writer = stream.writeStream.option(
            "checkpointLocation", lake.progress_folder("subscriber")
        )
        writer.trigger(availableNow=True).start(sink, "parquet").awaitTermination()
        return spark.read.schema(stream.schema).parquet(sink)

    batches = change_log.batch_numbers()
    table.load(extracts.first_load(PRODUCT_LINES))
    for batch_no in (number for number in batches if number <= 2):
        table.merge(change_log.winners_of(batch_no), rules)
    sink_df = run_subscriber()
    for batch_no in (number for number in batches if number > 2):
        table.merge(change_log.winners_of(batch_no), rules)
        sink_df = run_subscriber()
    return sink_df


CHANGE_FEED_SUBSCRIPTION_SQL = f"""
    WITH start AS (SELECT count(DISTINCT batch_no) FROM transacao_produto_cdc WHERE batch_no <= 2),
    received AS (
        SELECT {sql.fields(PRODUCT_LINES)}, 'insert' AS _change_type, step AS _commit_version
        FROM {sql.bronze_steps(PRODUCT_LINES)} WHERE step = (FROM start)
        UNION ALL
        SELECT * EXCLUDE (op) FROM {sql.bronze_feed(PRODUCT_LINES)}
        WHERE _commit_version > (FROM start))
    SELECT *, ({sql.WEIGHT})::BIGINT * qtdeproduto * vlproduto AS points_delta FROM received"""


def gold_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily and monthly sales, per product and overall, from two change feeds.

    Distinct counts are not additive, so a membership table tracks the number of sales for each
    transaction and customer in each group. The report's distinct counts are incremented when a
    member is added and decremented when it is removed. Each table is updated incrementally from
    the change feed of its upstream table.
    """
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    view = JoinedView(
        child=silver_view(extracts, "product_transaction", "idproducttransaction"),
        parent=silver_view(extracts, "transactions", "idtransaction"),
        attached=["idcustomer", "datecreate"],
        flag="has_transaction",
    )
    sales = lake.silver("sales")
    members = lake.gold("sales_members")
    report = lake.gold("sales")
    group_keys = {name: col(name) for name in ("grain", "period_start", "idproduct")}
    member_keys = {name: col(name) for name in ("is_customer", "member")}
    measures = {name: col(name) for name in ("quantity", "points")}
    is_customer = col("is_customer").cast("int")
    distinct_counts = {"n_transactions": 1 - is_customer, "n_customers": is_customer}
    member_totals = IncrementalTotals(
        sales,
        group_keys | member_keys,
        {"n_sales": lit(1)} | measures,
        _expand_group_memberships,
    )
    group_totals = IncrementalTotals(members, group_keys, distinct_counts | measures)
    for _ in replay_in_two_steps(view.child, view.parent):
        view.maintain(
            sales, lake.silver("current_transactions"), lake.progress_folder("sales")
        )
        member_totals.catch_up(members)
        group_totals.catch_up(report)
    return report.read()


GOLD_SALES_REPORT_SQL = f"""
    SELECT grain, date_trunc(grain, dtcriacao)::DATE AS period_start, idproduto AS idproduct,
           count(DISTINCT idtransacao) AS n_transactions, count(DISTINCT idcliente) AS n_customers,
           coalesce(sum(qtdeproduto), 0)::BIGINT AS quantity,
           coalesce(sum(qtdeproduto::BIGINT * vlproduto), 0)::BIGINT AS points
    FROM {sql.feed_current_rows(PRODUCT_LINES)}
    JOIN {sql.feed_current_rows(TRANSACTIONS)} USING (idtransacao),
    (VALUES ('day'), ('month')) grains (grain)
    WHERE idproduto IS NOT NULL AND dtcriacao IS NOT NULL
    GROUP BY grain, period_start, ROLLUP (idproduto)"""


def _expand_group_memberships(images: DataFrame) -> DataFrame:
    """Explode each sale into a transaction row and a customer row for each of its four groups.

    The groups are daily and monthly, per product and overall. Only transaction rows carry amounts.
    """
    periods = create_map(
        lit("day"), to_date("datecreate"), lit("month"), month_start("datecreate")
    )
    members_expr = """stack(2, false, idtransaction, BIGINT(amountproduct),
                          BIGINT(amountproduct) * valueproduct,
                       true, idcustomer, 0L, 0L) AS (is_customer, member, quantity, points)"""
    return (
        images.filter(all_not_null("idproduct", "datecreate"))
        .select("*", explode(periods).alias("grain", "period_start"))
        .withColumn("idproduct", explode(array("idproduct", lit(None))))
        .selectExpr("grain", "period_start", "idproduct", members_expr, CHANGE_TYPE)
        .filter(all_not_null("member"))
    )

"""Streaming queries: filtered and joined views, SCD Type 2 history, deduplication and aggregates.

Results are independent of micro-batch boundaries. Each stream is stopped and restarted at least
once, with part of its input delivered between runs.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tidelake.functions.changes import OP, has_known_op
from tidelake.functions.columns import all_not_null, exclude_names
from tidelake.functions.times import hour_start
from tidelake.operators.joins import union_all
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    PRODUCT_LINES,
    SOURCE_TABLES,
    TRANSACTIONS,
    Extracts,
    get_key_column,
)
from tidelake.session import run_in_parallel
from tidelake.sources.definitions import LOYALTY
from tidelake.sources.deliveries import Deliveries, deliver_in_two_halves
from tidelake.streaming.archive import deduplicate_stream
from tidelake.streaming.history import Scd2History
from tidelake.streaming.matching import StreamIntervalJoin
from tidelake.streaming.sessions import maintain_sessions
from tidelake.streaming.totals import IncrementalTotals, maintain_aggregate
from tidelake.streaming.views import JoinedView, View

DELIVERY_ORDER = ["batch_no", "change_seq"]
SESSION_GAP = timedelta(minutes=30)
MATCH_TOLERANCE = timedelta(hours=1)
TRACKED_COLUMNS = [
    "hasemail",
    "usestwitch",
    "usesyoutube",
    "usesbluesky",
    "hasinstagram",
    "amountpoints",
]


def silver_filtered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the customers eligible for an offer, adding and removing them as they change."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    view = silver_view(extracts, "offer_recipients", "idcustomer")
    table = lake.silver("offer_recipients")
    for _ in replay_in_two_steps(view):
        view.maintain(table, lake.progress_folder("offer_recipients"))
    return table.read()


SILVER_FILTERED_TABLE_SQL = f"""
    SELECT {sql.aliased_fields(CUSTOMERS)} FROM {sql.feed_current_rows(CUSTOMERS)}
    WHERE flemail = 1 AND qtdepontos > 0"""


def silver_joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product lines to their transaction's customer, time and system from two change feeds."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    view = JoinedView(
        child=silver_view(extracts, "product_transaction", "idproducttransaction"),
        parent=silver_view(extracts, "transactions", "idtransaction"),
        attached=["idcustomer", "datecreate", "systemoccurredtransaction"],
        flag="has_transaction",
    )
    table = lake.silver("lines_with_transaction")
    parent_table = lake.silver("current_transactions")
    for _ in replay_in_two_steps(view.child, view.parent):
        view.maintain(
            table, parent_table, lake.progress_folder("lines_with_transaction")
        )
    return table.read()


SILVER_JOINED_TABLE_SQL = f"""
    SELECT l.*, t.idtransaction IS NOT NULL AS has_transaction,
           idcustomer, datecreate, systemoccurredtransaction
    FROM (SELECT {sql.aliased_fields(PRODUCT_LINES)} FROM {sql.feed_current_rows(PRODUCT_LINES)}) l
    LEFT JOIN (SELECT {sql.aliased_fields(TRANSACTIONS)} FROM {sql.feed_current_rows(TRANSACTIONS)}) t
    ON l.idtransaction = t.idtransaction"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's channels and points balance."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    view = silver_view(extracts, "customers", "idcustomer")
    history = Scd2History(view, TRACKED_COLUMNS)
    table = lake.silver("customer_history")
    for _ in replay_in_two_steps(view):
        history.maintain(table, lake.progress_folder("customer_history"))
    return table.read()


_CUSTOMER_STATES = """(
    FROM clientes_feed
    WHERE idcliente IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete'))"""
CUSTOMER_HISTORY_SQL = f"""
    WITH steps AS (
        SELECT {sql.aliased_fields(CUSTOMERS)}, _commit_version, _commit_timestamp,
               if(_change_type = 'delete', NULL, [{", ".join(TRACKED_COLUMNS)}]) AS state
        FROM {sql.greatest(_CUSTOMER_STATES, "idcliente, _commit_version", ["feed_seq"])}),
    openings AS (
        FROM steps QUALIFY state IS NOT NULL AND state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY idcustomer ORDER BY _commit_version))
    SELECT idcustomer, {", ".join(TRACKED_COLUMNS)}, _commit_version AS from_version, to_version,
           _commit_timestamp AS valid_from, valid_to
    FROM openings o, LATERAL (
        SELECT min(s._commit_version) AS to_version,
               arg_min(s._commit_timestamp, s._commit_version) AS valid_to
        FROM steps s
        WHERE s.idcustomer = o.idcustomer AND s._commit_version > o._commit_version
              AND s.state IS DISTINCT FROM o.state)"""


def stream_points_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and sum points per customer, with retractions for updates and deletes."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    totals = IncrementalTotals(
        extracts.upstream(TRANSACTIONS),
        groups={"idcustomer": col("idcliente")},
        measures={"n_transactions": lit(1), "total_points": col("qtdepontos")},
    )
    table = lake.silver("points_per_customer")
    for _ in replay_in_two_steps(totals):
        totals.maintain(table, lake.progress_folder("points_per_customer"))
    return table.read()


STREAM_POINTS_PER_CUSTOMER_SQL = f"""
    SELECT idcliente AS idcustomer, sum(weight)::BIGINT AS n_transactions,
           sum(weight::BIGINT * coalesce(qtdepontos, 0))::BIGINT AS total_points
    FROM (SELECT *, {sql.WEIGHT} AS weight FROM transacoes_feed)
    GROUP BY idcliente HAVING n_transactions <> 0 OR total_points <> 0"""


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer change log, regardless of how late a duplicate arrives."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    dedup_keys = LOYALTY.schema(CUSTOMERS).names
    changes, deliveries = extracts.as_stream(CUSTOMERS, "change_seq", *dedup_keys)
    table = lake.bronze("first_deliveries")
    checkpoint_dir = lake.progress_folder("first_deliveries")
    for _ in deliver_in_two_halves(deliveries):
        deduplicate_stream(changes, dedup_keys, DELIVERY_ORDER, table, checkpoint_dir)
    return table.read()


STREAM_DROP_REDELIVERED_SQL = f"""
    SELECT * EXCLUDE (arrived_at) FROM clientes_cdc
    QUALIFY row_number() OVER (
        PARTITION BY {sql.fields(CUSTOMERS)}, op ORDER BY batch_no, change_seq) = 1"""


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, deletes and invalid rows per hour for the three CDC streams."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()

    def read_change_stream(table: str) -> tuple[DataFrame, Deliveries]:
        return extracts.as_stream(table, get_key_column(table), OP, "arrived_at")

    streams, deliveries = zip(
        *run_in_parallel(spark, read_change_stream, SOURCE_TABLES)
    )
    changes = union_all(
        stream.select(
            lit(table).alias("table_name"),
            hour_start("arrived_at").alias("hour_start"),
            isnull(get_key_column(table)).alias("null_key"),
            OP,
        )
        for table, stream in zip(SOURCE_TABLES, streams)
    )
    group_keys = ["table_name", "hour_start"]
    op = col(OP)
    hourly_counts = changes.groupBy(*group_keys).agg(
        count_if(op == "I").alias("n_inserts"),
        count_if(op == "U").alias("n_updates"),
        count_if(op == "D").alias("n_deletes"),
        count_if(op.isNull() | ~has_known_op()).alias("n_other"),
        count_if("null_key").alias("n_null_keys"),
    )
    table = lake.silver("change_volume")
    for _ in deliver_in_two_halves(*deliveries):
        maintain_aggregate(
            hourly_counts, group_keys, table, lake.progress_folder("change_volume")
        )
    return table.read()


STREAM_CHANGE_VOLUME_SQL = "FROM " + sql.for_each_table(
    """SELECT '{table}' AS table_name, date_trunc('hour', arrived_at) AS hour_start,
              count(*) FILTER (op = 'I') AS n_inserts, count(*) FILTER (op = 'U') AS n_updates,
              count(*) FILTER (op = 'D') AS n_deletes,
              count(*) - n_inserts - n_updates - n_deletes AS n_other,
              count(*) - count({key}) AS n_null_keys
       FROM {table}_cdc GROUP BY hour_start"""
)


def stream_hourly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points earned and spent per hour and source system, handling late and duplicate rows."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    fields = exclude_names(LOYALTY.fields(TRANSACTIONS), ["idcliente"])
    changes, deliveries = extracts.as_stream(TRANSACTIONS, "change_seq", *fields, OP)
    valid_inserts = changes.filter(
        (col(OP) == "I") & all_not_null("idtransacao", "dtcriacao")
    )
    deduplicated_table = lake.bronze("booked_transactions")
    table = lake.silver("hourly_points")
    points = col("qtdepontos").cast("bigint")
    totals = IncrementalTotals(
        deduplicated_table,
        groups={
            "hour_start": hour_start("dtcriacao"),
            "descsistemaorigem": col("descsistemaorigem"),
        },
        measures={
            "n_transactions": lit(1),
            "points_earned": when(points > 0, points),
            "points_spent": when(points < 0, -points),
        },
    )
    for _ in deliver_in_two_halves(deliveries):
        deduplicate_stream(
            valid_inserts,
            "idtransacao",
            DELIVERY_ORDER,
            deduplicated_table,
            lake.progress_folder("hourly_points"),
            after_batch=lambda: totals.catch_up(table),
        )
    totals.catch_up(table)
    return table.read()


STREAM_HOURLY_POINTS_SQL = """
    SELECT date_trunc('hour', dtcriacao) AS hour_start, descsistemaorigem,
           count(*) AS n_transactions,
           sum(greatest(qtdepontos, 0))::BIGINT AS points_earned,
           -sum(least(qtdepontos, 0))::BIGINT AS points_spent
    FROM (FROM transacoes_cdc WHERE op = 'I' AND idtransacao IS NOT NULL AND dtcriacao IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY idtransacao ORDER BY batch_no, change_seq) = 1)
    GROUP BY ALL"""


def stream_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join new product lines to their transaction if it arrived within an hour of them."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()

    def read_inserts(
        table: str, id_column: str, *extra_columns: str
    ) -> tuple[DataFrame, Deliveries]:
        columns = ["idtransacao", "arrived_at", *extra_columns]
        df, deliveries = extracts.as_stream(table, "change_seq", OP, *columns)
        return (
            df.filter(col(OP) == "I").selectExpr(
                f"change_seq AS {id_column}", *columns
            ),
            deliveries,
        )

    id_columns = "line_change_seq", "transaction_change_seq"
    lines, line_deliveries = read_inserts(
        PRODUCT_LINES, id_columns[0], "idtransacaoproduto", "idproduto"
    )
    transactions, transaction_deliveries = read_inserts(
        TRANSACTIONS, id_columns[1], "idcliente"
    )
    join = StreamIntervalJoin(
        lines, transactions, *id_columns, "idtransacao", "arrived_at", MATCH_TOLERANCE
    )
    table = lake.silver("matched_lines")
    for _ in deliver_in_two_halves(line_deliveries, transaction_deliveries):
        join.maintain(
            table, lake.bronze("arrivals"), lake.progress_folder("matched_lines")
        )
    return table.read().select(
        *id_columns, "idtransacaoproduto", "idtransacao", "idproduto", "idcliente"
    )


STREAM_MATCH_LINES_SQL = """
    SELECT l.change_seq AS line_change_seq, t.change_seq AS transaction_change_seq,
           l.idtransacaoproduto, l.idtransacao, l.idproduto, t.idcliente
    FROM transacao_produto_cdc l LEFT JOIN transacoes_cdc t
    ON t.op = 'I' AND t.idtransacao = l.idtransacao
       AND t.arrived_at BETWEEN l.arrived_at - INTERVAL 1 HOUR AND l.arrived_at + INTERVAL 1 HOUR
    WHERE l.op = 'I'"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer changes, ending a session after more than 30 minutes of inactivity."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    changes, deliveries = extracts.as_stream(
        CUSTOMERS, "idcliente", "dtatualizacao", OP
    )
    activity = changes.filter(col(OP).isin("I", "U"))
    table = lake.silver("customer_sessions")
    checkpoint_dir = lake.progress_folder("customer_sessions")
    for _ in deliver_in_two_halves(deliveries):
        maintain_sessions(
            activity, "idcliente", "dtatualizacao", SESSION_GAP, table, checkpoint_dir
        )
    return table.read().withColumnRenamed("n_events", "n_changes")


STREAM_CUSTOMER_SESSIONS_SQL = """
    WITH events AS (
        SELECT idcliente, dtatualizacao AS moment,
               moment - lag(moment) OVER (PARTITION BY idcliente ORDER BY moment) AS pause
        FROM clientes_cdc
        WHERE op IN ('I', 'U') AND idcliente IS NOT NULL AND dtatualizacao IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY idcliente ORDER BY moment) AS session_no
        FROM events)
    SELECT idcliente, min(moment) AS session_start, max(moment) AS session_end,
           count(*) AS n_changes
    FROM numbered GROUP BY idcliente, session_no"""


def silver_view(extracts: Extracts, query_name: str, key: str) -> View:
    """Build a view that applies a silver query to its source table's recorded change feed."""
    query = LOYALTY.query(query_name)
    return View(
        extracts.upstream(query.source), query, get_key_column(query.source), key
    )


def replay_in_two_steps(*consumers: View | IncrementalTotals) -> Iterator[None]:
    """Yield with the consumers' feeds at their initial load, then with all commits released."""
    yield
    for consumer in consumers:
        consumer.feed.release(*consumer.feed.unreleased())
    yield

"""Audits of CDC merge outcomes and of consistency between the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tidelake.functions.changes import OP
from tidelake.operators.feed import replay_feed_with_counts, get_latest_images
from tidelake.operators.joins import find_orphans, union_all
from tidelake.operators.latest import latest_per_key
from tidelake.operators.merge import apply_changes, change_file_rules, feed_rules
from tidelake.operators.multiset import count_differences
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    PRODUCT_LINES,
    SOURCE_TABLES,
    TRANSACTIONS,
    Extracts,
    get_key_column,
    with_table_name,
)
from tidelake.session import checkpoint_to_parquet, run_in_parallel
from tidelake.sources.definitions import LOYALTY

# Maps each child table to its parent. The foreign key is the parent's key column.
PARENTS = {TRANSACTIONS: CUSTOMERS, PRODUCT_LINES: TRANSACTIONS}


def merge_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge action for each transaction change, or the reason it was skipped."""
    extracts = Extracts(spark, data_dir)
    outcomes = (
        extracts.change_log(TRANSACTIONS)
        .only()
        .outcomes(extracts.snapshot(TRANSACTIONS))
    )
    return outcomes.select(
        "change_seq", "batch_no", "idtransacao", "outcome", "n_rows_changed"
    )


MERGE_OUTCOME_AUDIT_SQL = f"""
    WITH counted AS (
        SELECT *, dense_rank() OVER (ORDER BY batch_no) - 1 AS step
        FROM {sql.winners(TRANSACTIONS)}),
    met AS (
        SELECT change_seq, count(steps_left) AS n
        FROM counted LEFT JOIN {sql.bronze_steps(TRANSACTIONS)} USING (step, idtransacao)
        GROUP BY change_seq)
    SELECT change_seq, batch_no, idtransacao,
           CASE WHEN n IS NULL THEN 'superseded'
                WHEN op IN ('I', 'U') AND n = 0 THEN 'inserted'
                WHEN op = 'I' THEN 'insert_ignored'
                WHEN op = 'U' THEN 'updated'
                WHEN op = 'D' THEN if(n > 0, 'deleted', 'delete_ignored')
                ELSE 'unknown_op' END AS outcome,
           CASE WHEN outcome IN ('updated', 'deleted') THEN n
                WHEN outcome = 'inserted' THEN 1 ELSE 0 END AS n_rows_changed
    FROM transacoes_cdc LEFT JOIN met USING (change_seq)"""


def stale_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving customer changes that reach the merge after a batch with newer data."""
    stale_changes = Extracts(spark, data_dir).change_log(CUSTOMERS).only().stale()
    return stale_changes.select(
        "change_seq", "idcliente", "batch_no", OP, "dtatualizacao", "newest_before"
    )


STALE_CHANGE_AUDIT_SQL = f"""
    WITH counted AS (FROM {sql.winners(CUSTOMERS)} WHERE op IN ('I', 'U', 'D'))
    SELECT change_seq, idcliente, batch_no, op, dtatualizacao, newest_before
    FROM counted c, LATERAL (
        SELECT max(e.dtatualizacao) AS newest_before FROM counted e
        WHERE e.idcliente = c.idcliente AND e.batch_no < c.batch_no)
    WHERE op <> 'I' AND dtatualizacao < newest_before"""


def value_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product lines whose last change is superseded by a higher-priced one in its batch."""
    change_log = Extracts(spark, data_dir).change_log(PRODUCT_LINES)
    output_fields = {
        "change_seq": "sequence",
        "op": "values.op",
        "vlproduto": "values.vlproduto",
    }
    return change_log.hidden_by_order(LOYALTY.fields(PRODUCT_LINES)).select(
        "batch_no",
        "idtransacaoproduto",
        *(
            col(f"{side}.{path}").alias(f"{side}_{name}")
            for side in ("kept", "last")
            for name, path in output_fields.items()
        ),
    )


_LAST_DELIVERED = sql.greatest(
    "transacao_produto_cdc", per="batch_no, idtransacaoproduto", order=["change_seq"]
)
VALUE_ORDER_AUDIT_SQL = f"""
    SELECT batch_no, idtransacaoproduto,
           k.change_seq AS kept_change_seq, k.op AS kept_op, k.vlproduto AS kept_vlproduto,
           l.change_seq AS last_change_seq, l.op AS last_op, l.vlproduto AS last_vlproduto
    FROM {sql.winners(PRODUCT_LINES)} k
    JOIN {_LAST_DELIVERED} l USING (batch_no, idtransacaoproduto)
    WHERE (k.idtransacao, k.idproduto, k.qtdeproduto, k.vlproduto, k.op)
          IS DISTINCT FROM (l.idtransacao, l.idproduto, l.qtdeproduto, l.vlproduto, l.op)"""


def batch_boundary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows that differ between incremental merges and a single-batch rebuild."""
    extracts = Extracts(spark, data_dir)
    snapshot = extracts.snapshot(CUSTOMERS)
    change_log = extracts.change_log(CUSTOMERS).only(*snapshot.columns)
    tables = {
        "n_stepwise": change_log.replay(snapshot),
        "n_at_once": apply_changes(
            snapshot, change_log.newest(), change_file_rules(change_log.key)
        ),
    }
    return count_differences(tables, snapshot.columns)


BATCH_BOUNDARY_DRIFT_SQL = f"""
    SELECT {sql.fields(CUSTOMERS)},
           count(*) FILTER (stepwise) AS n_stepwise, count(*) FILTER (NOT stepwise) AS n_at_once
    FROM (SELECT *, true AS stepwise FROM {sql.bronze(CUSTOMERS)}
          UNION ALL
          SELECT *, false FROM {sql.bronze(CUSTOMERS, sql.as_one_batch(CUSTOMERS))})
    GROUP BY ALL HAVING n_stepwise <> n_at_once"""


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that differ between bronze and silver after a single catch-up batch."""
    feed = Extracts(spark, data_dir).feed(TRANSACTIONS).drop(OP)
    fields = LOYALTY.fields(TRANSACTIONS)
    key = get_key_column(TRANSACTIONS)
    initial_load = feed.filter(
        "_commit_version = 0 AND _change_type = 'insert'"
    ).select(*fields)
    backlog = get_latest_images(feed.filter("_commit_version > 0"), key)
    tables = {
        "n_bronze": replay_feed_with_counts(feed, fields),
        "n_silver": apply_changes(initial_load, backlog, feed_rules(key)),
    }
    return LOYALTY.query("transactions").run(
        count_differences(tables, fields), carry=list(tables)
    )


BRONZE_SILVER_RECONCILE_SQL = f"""
    SELECT * EXCLUDE (in_bronze),
           count(*) FILTER (in_bronze) AS n_bronze, count(*) FILTER (NOT in_bronze) AS n_silver
    FROM (
        SELECT *, false AS in_bronze FROM {sql.silver_caught_up(TRANSACTIONS)}
        UNION ALL
        SELECT *, true FROM {sql.feed_contents(TRANSACTIONS)})
    GROUP BY ALL HAVING n_bronze <> n_silver"""


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with no customer and product lines with no transaction after all merges."""
    extracts = Extracts(spark, data_dir)

    def compute_final_keys(table: str) -> DataFrame:
        key_cols = [
            get_key_column(name) for name in (table, PARENTS.get(table)) if name
        ]
        df = _compute_bronze_state(extracts, table, *key_cols)
        # Checkpoint transactions because they are read twice, as both child and parent.
        return checkpoint_to_parquet(df) if table == TRANSACTIONS else df

    final_keys = dict(
        zip(SOURCE_TABLES, run_in_parallel(spark, compute_final_keys, SOURCE_TABLES))
    )
    reports = []
    for table, parent in PARENTS.items():
        orphans = find_orphans(
            final_keys[table],
            get_key_column(parent),
            final_keys[parent],
            extracts.snapshot(parent),
        )
        reports.append(
            with_table_name(orphans.toDF("row_key", "parent_key", "reason"), table)
        )
    return union_all(reports)


ORPHAN_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {sql.KEY[table]} AS row_key,
               {sql.KEY[parent]} AS parent_key,
               CASE WHEN parent_key IS NULL THEN 'null_reference'
                    WHEN parent_key IN (SELECT {sql.KEY[parent]} FROM {parent}_full)
                        THEN 'parent_deleted'
                    ELSE 'parent_unknown' END AS reason
        FROM {sql.bronze(table)} ANTI JOIN {sql.bronze(parent)} USING ({sql.KEY[parent]})"""
    for table, parent in PARENTS.items()
)


def points_balance_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose points balance differs from their transaction total after all merges."""
    extracts = Extracts(spark, data_dir)
    customers = _compute_bronze_state(
        extracts, CUSTOMERS, "idcliente", "dtatualizacao", "qtdepontos"
    )
    balances = latest_per_key(customers, "idcliente", ["dtatualizacao", "qtdepontos"])
    transactions = _compute_bronze_state(
        extracts, TRANSACTIONS, *LOYALTY.fields(TRANSACTIONS)
    )
    transaction_totals = (
        transactions.distinct()
        .groupBy("idcliente")
        .agg(F.sum("qtdepontos").alias("points"))
    )
    points = coalesce("points", lit(0))
    return (
        balances.join(transaction_totals, "idcliente", "left")
        .select(
            col("idcliente").alias("idcustomer"),
            col("qtdepontos").alias("balance"),
            points.alias("transaction_points"),
            (col("qtdepontos") - points).alias("difference"),
        )
        .filter("idcustomer IS NOT NULL AND difference IS DISTINCT FROM 0")
    )


POINTS_BALANCE_RECONCILE_SQL = f"""
    WITH sums AS (
        SELECT idcliente, sum(qtdepontos)::BIGINT AS points
        FROM (SELECT DISTINCT * EXCLUDE (op) FROM {sql.bronze(TRANSACTIONS)}) GROUP BY idcliente)
    SELECT idcliente AS idcustomer, qtdepontos AS balance,
           coalesce(points, 0) AS transaction_points, balance - transaction_points AS difference
    FROM {sql.greatest(sql.bronze(CUSTOMERS), "idcliente", ["dtatualizacao", "qtdepontos"])}
    LEFT JOIN sums USING (idcliente)
    WHERE idcliente IS NOT NULL AND difference IS DISTINCT FROM 0"""


def _compute_bronze_state(extracts: Extracts, table: str, *columns: str) -> DataFrame:
    """Compute the given columns of a bronze table after all batches, without materializing it."""
    snapshot = extracts.snapshot(table).select(*columns)
    return extracts.change_log(table).only(*columns).replay(snapshot)

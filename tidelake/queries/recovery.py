"""Ingestion recovery scenarios: crashes, dropped tables, bad batches and lost checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tidelake.functions.changes import COMMIT_TIMESTAMP, COMMIT_VERSION
from tidelake.functions.columns import all_not_null
from tidelake.operators.feed import get_snapshot_at_version
from tidelake.operators.joins import union_all
from tidelake.plans.drills import FailurePoint, stopping
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    PRODUCT_LINES,
    SOURCE_TABLES,
    TRANSACTIONS,
    TYPED_JOB,
    Extracts,
    silver_task,
)
from tidelake.sources.definitions import LOYALTY
from tidelake.sources.deliveries import deliver_batches
from tidelake.sources.feeds import RecordedFeed
from tidelake.streaming.silver import SilverMode
from tidelake.tables.maintenance import repair, restore
from tidelake.tables.table import ROW_ID, ROW_VERSION, Table


def bronze_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bronze customers exactly once despite failures before and after a commit."""
    lake, deliveries = Extracts(spark, data_dir).as_typed_files(CUSTOMERS)
    task = TYPED_JOB.chain(CUSTOMERS).bronze
    table = lake.bronze(CUSTOMERS)
    failure_points = {2: FailurePoint.BEFORE_COMMIT, 3: FailurePoint.AFTER_COMMIT}
    for batch_no in deliver_batches(*deliveries):
        if batch_no in failure_points:
            with stopping(table, failure_points[batch_no]):
                task.run(lake)
        task.run(lake)
    task.run(lake)
    return table.read()


BRONZE_RESTART_AFTER_STOP_SQL = f"FROM {sql.bronze(CUSTOMERS)}"


def silver_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply committed transaction changes to silver exactly once despite failures in both layers."""
    lake, deliveries = Extracts(spark, data_dir).as_typed_files(TRANSACTIONS)
    bronze, silver = TYPED_JOB.chain(TRANSACTIONS).tasks
    for batch_no in deliver_batches(*deliveries):
        if batch_no == 2:
            with stopping(bronze.target(lake), FailurePoint.BEFORE_COMMIT):
                bronze.run(lake)
            silver.run(lake)
        bronze.run(lake)
        if batch_no == 3:
            with stopping(silver.target(lake), FailurePoint.AFTER_COMMIT):
                silver.run(lake)
        silver.run(lake)
    bronze.run(lake)
    silver.run(lake)
    return silver.target(lake).read().filter(all_not_null(silver.key))


SILVER_RESTART_AFTER_STOP_SQL = f"""
    SELECT {sql.aliased_fields(TRANSACTIONS)}
    FROM {sql.bronze(TRANSACTIONS)} WHERE idtransacao IS NOT NULL"""


def ingestion_run_failed_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on a run where the bronze transactions task fails; only its silver task is skipped."""
    extracts = Extracts(spark, data_dir)
    lake, deliveries = extracts.as_typed_files(*SOURCE_TABLES)
    for files in deliveries:
        files.deliver(*(batch_no for batch_no in files.batches if batch_no <= 3))
    TYPED_JOB.run_or_raise(lake)

    for table, files in zip(SOURCE_TABLES, deliveries):
        if not files.deliver(*files.batches):
            # Write an empty file for a source with no new changes so its task still commits.
            extracts.changes(table).filter("false").write.parquet(
                f"{files.landing}/empty"
            )
    with stopping(lake.bronze(TRANSACTIONS), FailurePoint.BEFORE_COMMIT):
        results = TYPED_JOB.run(lake)
    return union_all(
        result.task.target(lake)
        .read()
        .select(
            lit(result.task.name).alias("task"),
            lit(result.status.value).alias("status"),
            count(result.task.key).alias("n_rows"),
        )
        for result in results
    )


def _task_report_sql(
    table: str, silver: str, statuses: tuple[str, str], predicate: str
) -> str:
    changes = f"(SELECT * REPLACE (batch_no > 3 AS batch_no) FROM {table}_cdc WHERE {predicate})"
    return f"""
        SELECT unnest(['bronze_{table}', 'silver_{silver}']) AS task,
               unnest({list(statuses)}) AS status, count({sql.KEY[table]}) AS n_rows
        FROM {sql.bronze(table, changes)}"""


INGESTION_RUN_FAILED_TASK_SQL = " UNION ALL ".join(
    [
        _task_report_sql(CUSTOMERS, "customers", ("succeeded", "succeeded"), "true"),
        _task_report_sql(
            TRANSACTIONS, "transactions", ("failed", "skipped"), "batch_no <= 3"
        ),
        _task_report_sql(
            PRODUCT_LINES, "product_transaction", ("succeeded", "succeeded"), "true"
        ),
    ]
)


def bronze_rebuild_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze transactions and rebuild from the snapshot and all CDC files in one batch."""
    lake, [files] = Extracts(spark, data_dir).as_typed_files(TRANSACTIONS)
    task = TYPED_JOB.chain(TRANSACTIONS).bronze
    table = lake.bronze(TRANSACTIONS)
    files.deliver(*(batch_no for batch_no in files.batches if batch_no <= 2))
    task.run(lake)
    table.drop()
    files.deliver(*files.batches)
    task.run(lake)
    return table.read()


BRONZE_REBUILD_AFTER_DROP_SQL = (
    f"FROM {sql.bronze(TRANSACTIONS, sql.as_one_batch(TRANSACTIONS))}"
)


def bronze_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bronze product lines, treating batch 3 as bad and rolling back its merge."""
    lake, deliveries = Extracts(spark, data_dir).as_typed_files(PRODUCT_LINES)
    task = TYPED_JOB.chain(PRODUCT_LINES).bronze
    table = lake.bronze(PRODUCT_LINES)
    for batch_no in deliver_batches(*deliveries):
        task.run(lake)
        if batch_no == 3:
            restore(table, table.version - 1, task.key)
    task.run(lake)
    return table.read()


BRONZE_RESTORE_VERSION_SQL = f"FROM {sql.bronze(PRODUCT_LINES, '(FROM transacao_produto_cdc WHERE batch_no <> 3)')}"


def silver_rebuild_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop silver product lines at bronze version 3 and rebuild with an additional column."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    bronze = extracts.upstream(PRODUCT_LINES)
    task = silver_task(PRODUCT_LINES, mode=SilverMode.MERGE_EACH, skip_opening=True)
    old_schema_task = silver_task(
        PRODUCT_LINES, query_file="product_quantities", skip_opening=True
    )

    old_schema_task.run(lake, bronze=bronze)
    bronze.release(3)
    old_schema_task.run(lake, bronze=bronze)
    task.target(lake).drop()

    task.run(lake, bronze=bronze)
    bronze.release(*bronze.unreleased())
    task.run(lake, bronze=bronze)
    return task.target(lake).read().filter(all_not_null(task.key))


_LINES_AT_VERSION_3 = sql.feed_contents(PRODUCT_LINES, "_commit_version <= 3")
SILVER_REBUILD_AFTER_DROP_SQL = f"""
    FROM {sql.silver(PRODUCT_LINES, _LINES_AT_VERSION_3, "_commit_version > 3")}
    WHERE idproducttransaction IS NOT NULL"""


def silver_resume_without_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume silver transactions after checkpoint loss; only missing keys are backfilled."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    bronze = extracts.upstream(TRANSACTIONS)
    task = silver_task(TRANSACTIONS)
    table = task.target(lake)
    load_commit = table.load(lake.definitions.query(task.table).run(bronze.read(0)))
    bronze.release(max(bronze.unreleased(), default=1))
    task.run(lake, bronze=bronze)
    task.run(lake, bronze=bronze)
    df = table.stored_rows(table.head())
    return df.withColumn("backfilled", col(ROW_VERSION) > load_commit.version).drop(
        *ROW_ID
    )


SILVER_RESUME_WITHOUT_PROGRESS_SQL = f"""
    WITH kept AS {sql.feed_first_load(TRANSACTIONS)}
    SELECT {sql.aliased_fields(TRANSACTIONS)}, false AS backfilled FROM kept
    UNION ALL
    SELECT *, true
    FROM {sql.greatest(sql.feed_contents(TRANSACTIONS), "idtransacao", sql.FIELDS[TRANSACTIONS])}
    ANTI JOIN kept USING (idtransacao)"""


def silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up silver customers by applying all commits since the initial load in one merge."""
    table, _ = _caught_up(Extracts(spark, data_dir), CUSTOMERS)
    return table.read()


SILVER_CATCH_UP_SQL = f"FROM {sql.silver_caught_up(CUSTOMERS)}"


def silver_repair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver transactions with bronze after a catch-up merge and return the changes."""
    extracts = Extracts(spark, data_dir)
    task = silver_task(TRANSACTIONS)
    table, bronze = _caught_up(extracts, TRANSACTIONS)
    snapshot = get_snapshot_at_version(
        extracts.feed(TRANSACTIONS), LOYALTY.fields(TRANSACTIONS), bronze.version
    )
    commit = repair(table, LOYALTY.query(task.table).run(snapshot), task.key)
    return table.changes(after=commit.version - 1).drop(
        COMMIT_VERSION, COMMIT_TIMESTAMP
    )


SILVER_REPAIR_DRIFT_SQL = f"""
    WITH stored AS MATERIALIZED {sql.silver_caught_up(TRANSACTIONS)},
    wanted AS MATERIALIZED (
        SELECT {sql.aliased_fields(TRANSACTIONS)} FROM {sql.feed_contents(TRANSACTIONS)}),
    wrong AS ((FROM stored EXCEPT ALL FROM wanted) UNION (FROM wanted EXCEPT ALL FROM stored))
    SELECT *, if(idtransaction IN (SELECT idtransaction FROM wanted), 'update_preimage', 'delete')
              AS _change_type
    FROM stored s SEMI JOIN wrong w ON s.idtransaction IS NOT DISTINCT FROM w.idtransaction
    UNION ALL
    SELECT *, if(idtransaction IN (SELECT idtransaction FROM stored), 'update_postimage', 'insert')
    FROM wanted s SEMI JOIN wrong w ON s.idtransaction IS NOT DISTINCT FROM w.idtransaction"""


def _caught_up(extracts: Extracts, table: str) -> tuple[Table, RecordedFeed]:
    """Load a silver table, merge all later commits at once and return it with its upstream feed."""
    lake = extracts.new_lakehouse()
    bronze = extracts.upstream(table)
    task = silver_task(table, skip_opening=True)
    task.run(lake, bronze=bronze)
    bronze.release(*bronze.unreleased())
    task.run(lake, bronze=bronze)
    task.run(lake, bronze=bronze)
    return task.target(lake), bronze

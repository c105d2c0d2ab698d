"""Merge strategies and table features such as change feeds, compaction and retention."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tidelake.functions.changes import OP, has_known_op
from tidelake.functions.columns import all_not_null, exclude_names
from tidelake.functions.times import month_start
from tidelake.operators.change_log import ChangeLog
from tidelake.operators.joins import union_all
from tidelake.operators.merge import (
    MergeRules,
    change_file_rules,
    last_write_wins_rules,
    soft_delete_rules,
    upsert_rules,
)
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    PRODUCT_LINES,
    TRANSACTIONS,
    TYPED_JOB,
    Extracts,
)
from tidelake.session import new_shared_folder
from tidelake.sources.deliveries import deliver_batches
from tidelake.tables.maintenance import expire_versions
from tidelake.tables.table import Table


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per customer across the entire log, regardless of ``op``."""
    log = Extracts(spark, data_dir).change_log(CUSTOMERS)
    return replace(log, rows=log.rows.drop("batch_no", "arrived_at")).newest()


LATEST_CHANGE_PER_KEY_SQL = f"""
    SELECT * EXCLUDE (batch_no, arrived_at)
    FROM {sql.greatest("clientes_cdc", "idcliente", ["dtatualizacao", "change_seq"])}"""


def bronze_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze customers change feed: the initial load, then one commit per batch."""
    extracts = Extracts(spark, data_dir)
    log = extracts.change_log(CUSTOMERS)
    return _load_and_merge(
        extracts.first_load(CUSTOMERS), log, change_file_rules(log.key)
    ).changes()


# Commit timestamps use wall-clock time, so they are the only column the SQL cannot reproduce.
BRONZE_CHANGE_FEED_WITHOUT_TIMES_SQL = f"FROM {sql.bronze_feed(CUSTOMERS)}"


def merge_guarded_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers without letting late-arriving changes overwrite or delete newer data."""
    extracts = Extracts(spark, data_dir)
    log = extracts.change_log(CUSTOMERS)
    rules = change_file_rules(log.key, guard_by=log.order_by)
    return _load_and_merge(extracts.first_load(CUSTOMERS), log, rules).read()


_NOT_STALE = "NOT coalesce(s.dtatualizacao > c.dtatualizacao, false)"
MERGE_GUARDED_BY_TIME_SQL = "FROM " + sql.bronze(
    CUSTOMERS,
    delete=f"c.op = 'D' AND {_NOT_STALE}",
    update=f"c.op = 'U' AND {_NOT_STALE}",
)


def merge_last_writer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers with last-write-wins semantics, independent of how changes are batched.

    A change with no event timestamp, such as a key-only delete, falls back to its arrival
    time.
    """
    extracts = Extracts(spark, data_dir)
    log = extracts.change_log(CUSTOMERS)
    valid_df = log.rows.filter(all_not_null(log.key) & has_known_op())
    timestamped_df = valid_df.withColumn(
        "written_at", coalesce(log.order_by, "arrived_at")
    )
    order_columns = {
        "written_at": col(log.order_by),
        log.sequence: lit(None).cast("bigint"),
    }
    table = _load_and_merge(
        extracts.first_load(CUSTOMERS).withColumns(order_columns),
        replace(log, rows=timestamped_df, order_by="written_at"),
        last_write_wins_rules(log.key, list(order_columns)),
    )
    return table.read().filter(f"{OP} IS DISTINCT FROM 'D'").drop(*order_columns)


_LAST_WRITES = sql.greatest(
    """(SELECT *, coalesce(dtatualizacao, arrived_at) AS written_at FROM clientes_cdc
        WHERE idcliente IS NOT NULL AND op IN ('I', 'U', 'D'))""",
    per="idcliente",
    order=["written_at", "change_seq"],
)
MERGE_LAST_WRITER_WINS_SQL = f"""
    SELECT * EXCLUDE (written_at)
    FROM (SELECT unnest(CASE WHEN c.op IS NULL OR s.written_at > c.written_at THEN s ELSE c END)
          FROM (SELECT *, dtatualizacao AS written_at FROM {sql.first_load(CUSTOMERS)}) s
          FULL JOIN (SELECT {sql.fields(CUSTOMERS)}, op, written_at FROM {_LAST_WRITES}) c
          ON s.idcliente = c.idcliente)
    WHERE op IS DISTINCT FROM 'D'"""


def merge_skip_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers, skipping timestamp-only updates (sign-ins) that would bloat the feed."""
    extracts = Extracts(spark, data_dir)
    snapshot_df = extracts.first_load(CUSTOMERS)
    log = extracts.change_log(CUSTOMERS)
    tracked_columns = exclude_names(snapshot_df.columns, [log.key, log.order_by, OP])
    return _load_and_merge(
        snapshot_df, log, change_file_rules(log.key, watched=tracked_columns)
    ).read()


_ANY_COLUMN_CHANGED = " OR ".join(
    f"s.{column} IS DISTINCT FROM c.{column}" for column in sql.FIELDS[CUSTOMERS][1:-1]
)
MERGE_SKIP_UNCHANGED_SQL = "FROM " + sql.bronze(
    CUSTOMERS, update=f"c.op = 'U' AND ({_ANY_COLUMN_CHANGED})"
)


def merge_insert_as_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product lines in delivery order, treating inserts as upserts so no change is lost."""
    extracts = Extracts(spark, data_dir)
    log = extracts.change_log(PRODUCT_LINES)
    valid_df = log.rows.filter(all_not_null(log.key) & has_known_op())
    log = replace(log, rows=valid_df, order_by=log.sequence)
    return _load_and_merge(
        extracts.first_load(PRODUCT_LINES), log, upsert_rules(log.key)
    ).read()


MERGE_INSERT_AS_UPSERT_SQL = f"""
    WITH usable AS (
        FROM transacao_produto_cdc WHERE idtransacaoproduto IS NOT NULL AND op IN ('I', 'U', 'D'))
    FROM {sql.first_load(PRODUCT_LINES)} ANTI JOIN usable USING (idtransacaoproduto)
    UNION ALL
    SELECT {sql.fields(PRODUCT_LINES)}, op
    FROM {sql.greatest("usable", "idtransacaoproduto", ["batch_no", "change_seq"])}
    WHERE op <> 'D'"""


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product lines on the composite key (transaction, product) instead of the line ID."""
    extracts = Extracts(spark, data_dir)
    log = replace(extracts.change_log(PRODUCT_LINES), key=["idtransacao", "idproduto"])
    return _load_and_merge(
        extracts.first_load(PRODUCT_LINES), log, change_file_rules(log.key)
    ).read()


MERGE_COMPOSITE_KEY_SQL = (
    f"FROM {sql.bronze(PRODUCT_LINES, key=['idtransacao', 'idproduto'])}"
)


def merge_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers with soft deletes, so transactions can still reference deleted customers."""
    extracts = Extracts(spark, data_dir)
    marker_column = "deleted_in_batch"
    snapshot_df = extracts.snapshot(CUSTOMERS)
    log = extracts.change_log(CUSTOMERS)
    changes_df = log.rows.withColumn(
        marker_column, when(col(OP) == "D", col(log.batch))
    )
    initial_df = snapshot_df.withColumn(marker_column, lit(None).cast("int"))
    rules = soft_delete_rules(log.key, snapshot_df.columns, marker_column)
    return _load_and_merge(initial_df, replace(log, rows=changes_df), rules).read()


MERGE_SOFT_DELETE_SQL = "FROM " + sql.last_step(
    sql.merge_steps(
        start="(SELECT *, NULL::INTEGER AS deleted_in_batch FROM clientes_full)",
        winners=f"""(SELECT *, if(op = 'D', batch_no, NULL) AS deleted_in_batch
                     FROM {sql.winners(CUSTOMERS)})""",
        columns=[*sql.FIELDS[CUSTOMERS], "deleted_in_batch"],
        key=["idcliente"],
        delete="false",
        update="if(s.deleted_in_batch IS NULL, c.op IN ('U', 'D'), c.op IN ('I', 'U'))",
        assign={
            column: f"if(c.op = 'D', s.{column}, c.{column})"
            for column in sql.FIELDS[CUSTOMERS]
        },
    )
)


def merge_into_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transactions into a table partitioned by month, rewriting only affected partitions."""
    extracts = Extracts(spark, data_dir)
    partition_columns = {"created_month": month_start("dtcriacao")}
    snapshot_df = extracts.first_load(TRANSACTIONS)
    log = extracts.change_log(TRANSACTIONS)
    log = replace(log, rows=log.rows.withColumns(partition_columns))
    rules = change_file_rules(log.key)
    return _load_and_merge(
        snapshot_df.withColumns(partition_columns),
        log,
        rules,
        folder_by="created_month",
    ).read()


MERGE_INTO_MONTHLY_FOLDERS_SQL = f"""
    SELECT *, date_trunc('month', dtcriacao)::DATE AS created_month
    FROM {sql.bronze(TRANSACTIONS)}"""


def merge_with_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the bronze customers schema to add ``flbluesky`` after batch 3, without a reload."""
    lake, deliveries = Extracts(spark, data_dir).as_typed_files(CUSTOMERS)
    task = TYPED_JOB.chain(CUSTOMERS).bronze
    old_fields = [
        field
        for field in lake.definitions.schema(CUSTOMERS)
        if field.name != "flbluesky"
    ]
    old_schema_task = replace(task, schema=StructType(old_fields))
    old_schema_task.load_snapshot(lake)
    for batch_no in deliver_batches(*deliveries):
        (old_schema_task if batch_no <= 3 else task).run(lake)
    task.run(lake)
    return lake.bronze(CUSTOMERS).read()


MERGE_WITH_ADDED_COLUMN_SQL = "FROM " + sql.last_step(
    sql.merge_steps(
        start=f"(SELECT * REPLACE (NULL::INTEGER AS flbluesky) FROM {sql.first_load(CUSTOMERS)})",
        winners=f"""(SELECT * REPLACE (if(batch_no > 3, flbluesky, NULL) AS flbluesky)
                     FROM {sql.winners(CUSTOMERS)})""",
        columns=[*sql.FIELDS[CUSTOMERS], "op"],
        key=["idcliente"],
    )
)


def table_compaction_and_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the transactions table and expire old versions, then merge the last batch.

    Return the rows of both the compacted and the final version.
    """
    extracts = Extracts(spark, data_dir)
    log = extracts.change_log(TRANSACTIONS)
    table = extracts.new_lakehouse().bronze(TRANSACTIONS)
    rules = change_file_rules(log.key)
    batches = log.batch_numbers()
    table.load(extracts.first_load(TRANSACTIONS))
    for batch_no in batches[:-1]:
        table.merge(log.winners_of(batch_no), rules)
    compaction_commit = table.compact()
    expire_versions(table, keep=1)
    for batch_no in batches[-1:]:
        table.merge(log.winners_of(batch_no), rules)
    states = {"compacted": table.read(compaction_commit.version), "final": table.read()}
    return union_all(
        df.select(lit(name).alias("state"), "*") for name, df in states.items()
    )


TABLE_COMPACTION_AND_RETENTION_SQL = f"""
    WITH states AS MATERIALIZED {sql.bronze_steps(TRANSACTIONS)}
    SELECT 'compacted' AS state, {sql.fields(TRANSACTIONS)}, op
    FROM states WHERE steps_left = 1 OR step + steps_left = 0
    UNION ALL
    SELECT 'final', {sql.fields(TRANSACTIONS)}, op FROM states WHERE steps_left = 0"""


def change_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compacted customer change log that replays to the same table as the full log."""
    log = Extracts(spark, data_dir).change_log(CUSTOMERS)
    table = Table(spark, new_shared_folder(spark, "compacted-log"))
    table.load(replace(log, rows=log.rows.drop("arrived_at")).compacted())
    return table.read()


CHANGE_LOG_COMPACTION_SQL = f"""
    WITH counted AS (
        SELECT * EXCLUDE (arrived_at) FROM {sql.winners(CUSTOMERS)} WHERE op IN ('I', 'U', 'D')),
    since_last_delete AS (
        FROM counted c WHERE idcliente IS NOT NULL AND NOT EXISTS (
            FROM counted d
            WHERE d.idcliente = c.idcliente AND d.op = 'D' AND d.batch_no > c.batch_no))
    FROM counted WHERE idcliente IS NULL AND op <> 'D'
    UNION ALL
    FROM {sql.greatest(
        "since_last_delete", "idcliente, op = 'D'", ["op", "if(op = 'U', batch_no, -batch_no)"]
    )}"""


def _load_and_merge(
    snapshot_df: DataFrame,
    log: ChangeLog,
    rules: MergeRules,
    folder_by: str | None = None,
) -> Table:
    """Load the snapshot into a new table and merge the change log, one commit per batch."""
    table = Table(
        snapshot_df.sparkSession, new_shared_folder(snapshot_df.sparkSession, "table")
    )
    table.load(snapshot_df, folder_by)
    for batch_no in log.batch_numbers():
        table.merge(log.winners_of(batch_no), rules)
    return table

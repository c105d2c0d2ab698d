"""Core ingestion jobs: CSV files to bronze, and the bronze change feed to silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, url_decode
from pyspark.sql.types import StructType

from tidelake.functions.columns import all_not_null
from tidelake.operators.joins import union_all
from tidelake.plans.job import Job
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CSV_JOB,
    CUSTOMERS,
    PRODUCT_LINES,
    SOURCE_TABLES,
    TRANSACTIONS,
    Extracts,
    with_table_name,
    silver_task,
)
from tidelake.sources.deliveries import deliver_in_two_halves, deliver_batches
from tidelake.sources.file_formats import stream_change_files
from tidelake.streaming.archive import archive_stream
from tidelake.streaming.runner import drain
from tidelake.streaming.silver import SilverMode, SilverTask

POLL_INTERVAL = "50 milliseconds"


def snapshot_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze transactions with their CSV snapshot, and read the table back."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    extracts.csv_snapshot(lake, TRANSACTIONS)
    CSV_JOB.chain(TRANSACTIONS).bronze.load_snapshot(lake)
    return lake.bronze(TRANSACTIONS).read()


SNAPSHOT_FULL_LOAD_SQL = (
    f"SELECT {sql.fields(TRANSACTIONS)}, op FROM {sql.csv_snapshot(TRANSACTIONS)}"
)


def change_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every transaction CDC line as a typed row, with its source file and batch number."""
    extracts = Extracts(spark, data_dir)
    lake = extracts.new_lakehouse()
    deliveries = extracts.csv_deliveries(lake, TRANSACTIONS, keep_files=True)
    partition_schema = (
        StructType().add("batch_no", "integer").add("file_name", "string")
    )
    schema = lake.definitions.schema(TRANSACTIONS)
    changes_df = stream_change_files(
        spark, deliveries.landing, schema, folder_columns=partition_schema
    )
    file_name = url_decode(coalesce("file_name", lit(""))).alias("file_name")
    changes_df = changes_df.select(*schema.names, file_name, "batch_no")

    archive = lake.bronze("transacoes_archive")
    for _ in deliver_in_two_halves(deliveries):
        archive_stream(changes_df, archive, lake.progress_folder("archive"))
    return archive.read()


CHANGE_FILE_STREAM_SQL = f"""
    SELECT {sql.fields(TRANSACTIONS)}, op, file_name, batch_no
    FROM {sql.csv_changes(TRANSACTIONS)}"""


def bronze_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customers from CSV into bronze, keeping each customer's latest update per batch."""
    return _ingest_bronze_from_csv(Extracts(spark, data_dir), CUSTOMERS)


BRONZE_CUSTOMERS_INGEST_SQL = f"FROM {sql.bronze_from_csv(CUSTOMERS)}"


def bronze_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transactions from CSV into bronze.

    Corrections keep the original timestamp, so ``op`` breaks ties.
    """
    return _ingest_bronze_from_csv(Extracts(spark, data_dir), TRANSACTIONS)


BRONZE_TRANSACTIONS_INGEST_SQL = f"FROM {sql.bronze_from_csv(TRANSACTIONS)}"


def bronze_product_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest product lines from CSV into bronze.

    Product lines have no timestamp, so deduplication keeps the highest-priced change.
    """
    return _ingest_bronze_from_csv(Extracts(spark, data_dir), PRODUCT_LINES)


BRONZE_PRODUCT_LINES_INGEST_SQL = f"FROM {sql.bronze_from_csv(PRODUCT_LINES)}"


def silver_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver customers from bronze, then apply the change feed commit by commit."""
    return _ingest_silver_from_feed(Extracts(spark, data_dir), CUSTOMERS)


SILVER_CUSTOMERS_INGEST_SQL = (
    f"FROM {sql.silver(CUSTOMERS, sql.feed_first_load(CUSTOMERS))}"
)


def silver_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver transactions from bronze, then apply the change feed commit by commit."""
    return _ingest_silver_from_feed(Extracts(spark, data_dir), TRANSACTIONS)


SILVER_TRANSACTIONS_INGEST_SQL = (
    f"FROM {sql.silver(TRANSACTIONS, sql.feed_first_load(TRANSACTIONS))}"
)


def silver_product_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver product lines from bronze, then apply the change feed commit by commit."""
    return _ingest_silver_from_feed(Extracts(spark, data_dir), PRODUCT_LINES)


SILVER_PRODUCT_LINES_INGEST_SQL = (
    f"FROM {sql.silver(PRODUCT_LINES, sql.feed_first_load(PRODUCT_LINES))}"
)


def ingestion_run_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job after each delivery and return all silver rows with non-null keys."""
    results = _ingest_silver_from_csv(Extracts(spark, data_dir), CSV_JOB)
    return union_all(df.filter(all_not_null(task.key)) for task, df in results)


INGESTION_RUN_ALL_TABLES_SQL = " UNION ALL BY NAME ".join(
    f"""SELECT '{silver_table}' AS table_name, {sql.aliased_fields(table)}
        FROM {sql.bronze_from_csv(table)} WHERE {sql.KEY[table]} IS NOT NULL"""
    for table, silver_table in sql.SILVER_TABLE.items()
)


def ingestion_run_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job in silver mirror mode, which avoids a join and handles null keys."""
    job = CSV_JOB.with_silver_settings(mode=SilverMode.MIRROR)
    return union_all(
        df for _, df in _ingest_silver_from_csv(Extracts(spark, data_dir), job)
    )


INGESTION_RUN_MIRRORED_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{silver_table}' AS table_name, {sql.aliased_fields(table)} FROM {sql.bronze_from_csv(table)}"
    for table, silver_table in sql.SILVER_TABLE.items()
)


def continuous_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream customer files through bronze and silver as they land; return final silver rows."""
    lake, deliveries = Extracts(spark, data_dir).as_csv_files(CUSTOMERS)
    job = Job([CSV_JOB.chain(CUSTOMERS)]).with_silver_settings(mode=SilverMode.MIRROR)
    with job.running(lake, every=POLL_INTERVAL) as (bronze_query, silver_query):
        for _ in deliver_batches(*deliveries):
            drain(bronze_query)
        drain(silver_query)
    return lake.silver("customers").read()


CONTINUOUS_INGEST_SQL = (
    f"SELECT {sql.aliased_fields(CUSTOMERS)} FROM {sql.bronze_from_csv(CUSTOMERS)}"
)


def _ingest_bronze_from_csv(extracts: Extracts, table: str) -> DataFrame:
    """Run a bronze task after each delivery, then once more with no new data."""
    lake, deliveries = extracts.as_csv_files(table)
    task = CSV_JOB.chain(table).bronze
    for _ in deliver_batches(*deliveries):
        task.run(lake)
    task.run(lake)
    return lake.bronze(table).read()


def _ingest_silver_from_feed(extracts: Extracts, table: str) -> DataFrame:
    """Run a silver task on the initial load, after all upstream commits, then with no new data."""
    lake = extracts.new_lakehouse()
    bronze = extracts.upstream(table)
    task = silver_task(table, mode=SilverMode.MERGE_EACH)
    task.run(lake, bronze=bronze)
    bronze.release(*bronze.unreleased())
    task.run(lake, bronze=bronze)
    task.run(lake, bronze=bronze)
    return task.target(lake).read()


def _ingest_silver_from_csv(
    extracts: Extracts, job: Job
) -> list[tuple[SilverTask, DataFrame]]:
    """Run a job after each delivery, then once more with no new data."""
    lake, deliveries = extracts.as_csv_files(*SOURCE_TABLES)
    for _ in deliver_batches(*deliveries):
        job.run_or_raise(lake)
    job.run_or_raise(lake)
    return [
        (task, with_table_name(task.target(lake).read(), task.table))
        for chain in job.chains
        for task in chain.silver
    ]

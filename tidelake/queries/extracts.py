"""Read the loyalty programme's extracts and stage them for ingestion into new lakehouses."""

from dataclasses import dataclass, replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidelake.functions.changes import OP
from tidelake.lakehouse import Lakehouse
from tidelake.operators.change_log import ChangeLog
from tidelake.plans.job import Job
from tidelake.session import run_in_parallel, new_shared_folder
from tidelake.sources.definitions import LOYALTY
from tidelake.sources.deliveries import BATCH, Deliveries, write_snapshot_files
from tidelake.sources.feeds import RecordedFeed
from tidelake.sources.file_formats import stream_change_files
from tidelake.streaming.silver import SilverTask

CUSTOMERS = "clientes"
TRANSACTIONS = "transacoes"
PRODUCT_LINES = "transacao_produto"
SOURCE_TABLES = (CUSTOMERS, TRANSACTIONS, PRODUCT_LINES)

CSV_JOB = Job.from_definitions(LOYALTY)
# Typed changes have a sequence number in delivery order, which breaks ties in the order column.
TYPED_JOB = CSV_JOB.with_bronze_settings(file_format="parquet", sequence="change_seq")


def get_key_column(table: str) -> str:
    return CSV_JOB.chain(table).bronze.key


def silver_task(table: str, **overrides) -> SilverTask:
    """Return the job's silver task for a source table, with ``overrides`` applied."""
    [task] = CSV_JOB.chain(table).silver
    return replace(task, **overrides)


def with_table_name(df: DataFrame, table: str) -> DataFrame:
    """Prepend a ``table_name`` column to identify the rows in a union with other tables."""
    return df.select(lit(table).alias("table_name"), "*")


@dataclass(frozen=True)
class Extracts:
    """A folder with the three source tables as typed rows, as CSV lines and as change feeds."""

    spark: SparkSession
    folder: str

    def snapshot(self, table: str) -> DataFrame:
        """Read ``<table>_full``, the initial full export of the source table."""
        return self.first_load(table).drop(OP)

    def first_load(self, table: str) -> DataFrame:
        """Read the snapshot as a bronze table's initial load, with a null ``op``."""
        return self._read(f"{table}_full", _declared(table))

    def changes(self, table: str) -> DataFrame:
        """Read ``<table>_cdc``, the changes since the snapshot with their arrival times."""
        schema = f"change_seq BIGINT, {_declared(table)}, batch_no INT, arrived_at TIMESTAMP_NTZ"
        return self._read(f"{table}_cdc", schema)

    def change_log(self, table: str) -> ChangeLog:
        """Return the table's change log, using the bronze task's merge key and order column."""
        task = TYPED_JOB.chain(table).bronze
        return ChangeLog(self.changes(table), task.key, task.order_by)

    def feed(self, table: str, kind: str = "feed") -> DataFrame:
        """Read ``<table>_feed``, the change feed of an upstream bronze table.

        Pass ``kind="relay"`` to read a feed received over an unreliable transport.
        """
        metadata_ddl = "_change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
        return self._read(
            f"{table}_{kind}", f"feed_seq BIGINT, {_declared(table)}, {metadata_ddl}"
        )

    def upstream(self, table: str) -> RecordedFeed:
        """Return the change feed as a replayable source table, positioned at its initial load."""
        folder = new_shared_folder(self.spark, "upstream")
        return RecordedFeed(self.feed(table), LOYALTY.fields(table), folder)

    def snapshot_lines(self) -> DataFrame:
        """Read ``full_load_lines``, the raw lines of all CSV snapshot files."""
        schema = (
            "line_seq BIGINT, table_name STRING, file_name STRING, line_text STRING"
        )
        return self._read("full_load_lines", schema)

    def change_lines(self) -> DataFrame:
        """Read ``cdc_lines``, the raw lines of all CSV change files."""
        metadata_ddl = "table_name STRING, file_name STRING, batch_no INT"
        return self._read(
            "cdc_lines", f"line_seq BIGINT, {metadata_ddl}, line_text STRING"
        )

    def new_lakehouse(self) -> Lakehouse:
        return Lakehouse(self.spark, new_shared_folder(self.spark, "lakehouse"))

    def csv_snapshot(self, lake: Lakehouse, table: str) -> None:
        """Write a table's CSV snapshot files to its snapshot folder in ``lake``."""
        lines_df = self.snapshot_lines().filter(col("table_name") == table)
        write_snapshot_files(lines_df, lake.snapshot_folder(table))

    def csv_deliveries(
        self, lake: Lakehouse, table: str, keep_files: bool = False
    ) -> Deliveries:
        """Stage a table's CSV change files for delivery to ``lake``."""
        lines_df = self.change_lines().filter(col("table_name") == table)
        return Deliveries.of_lines(lines_df, lake.change_folder(table), keep_files)

    def as_csv_files(self, *tables: str) -> tuple[Lakehouse, list[Deliveries]]:
        """Create an empty lakehouse for ``CSV_JOB``, with snapshots written and changes staged."""
        lake = self.new_lakehouse()
        write_tasks = [partial(self.csv_deliveries, lake, table) for table in tables]
        write_tasks += [partial(self.csv_snapshot, lake, table) for table in tables]
        return lake, run_in_parallel(self.spark, call, write_tasks)[: len(tables)]

    def as_typed_files(self, *tables: str) -> tuple[Lakehouse, list[Deliveries]]:
        """Create a lakehouse and stage changes for ``TYPED_JOB``; snapshots are read in place."""
        lake = self.new_lakehouse()
        lake.snapshots = self.folder + "/{table}_full.parquet"

        def stage_changes(table: str) -> Deliveries:
            return Deliveries.of_rows(self.changes(table), lake.change_folder(table))

        return lake, run_in_parallel(self.spark, stage_changes, tables)

    def as_stream(self, table: str, *columns: str) -> tuple[DataFrame, Deliveries]:
        """Return a stream of ``columns`` from a table's typed changes, and its input deliveries."""
        changes_df = self.changes(table).select(*columns, BATCH)
        deliveries = Deliveries.of_rows(
            changes_df, new_shared_folder(self.spark, "landing")
        )
        return (
            stream_change_files(
                self.spark, deliveries.landing, changes_df.schema, "parquet"
            ),
            deliveries,
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def _declared(table: str) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in LOYALTY.schema(table)
    )

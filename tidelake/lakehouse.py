"""Storage layout of a lakehouse's tables, streaming checkpoints and landing files."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidelake.files import FileStore
from tidelake.sources.definitions import LOYALTY, Definitions
from tidelake.tables.catalog import publish_folder, register_commit_view
from tidelake.tables.table import Table

LAYERS = ("bronze", "silver", "gold")


@dataclass
class Lakehouse:
    """A lakehouse with tables in ``<root>/<layer>`` and checkpoints in ``<root>/progress``.

    ``snapshots`` and ``changes`` are path templates for a source table's landing folders. Both
    support ``{root}`` and ``{table}`` placeholders.
    """

    spark: SparkSession
    root: str
    snapshots: str = "{root}/landing/full_load/{table}"
    changes: str = "{root}/landing/cdc/{table}"
    definitions: Definitions = LOYALTY
    _tables: dict[str, Table] = field(default_factory=dict, init=False, repr=False)

    def bronze(self, table_name: str) -> Table:
        return self._table(f"bronze/{table_name}")

    def silver(self, table_name: str) -> Table:
        return self._table(f"silver/{table_name}")

    def gold(self, table_name: str) -> Table:
        return self._table(f"gold/{table_name}")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by ``<layer>_<table>``."""
        file_store = FileStore(self.spark, self.root)
        candidates = {
            f"{layer}_{name}": self._table(f"{layer}/{name}")
            for layer in LAYERS
            for name in file_store.subfolders(f"{self.root}/{layer}")
        }
        return {name: table for name, table in candidates.items() if table.exists()}

    def publish(self) -> None:
        """Register the tables in the session catalog as ``<layer>.<table>``.

        Later commits update these entries, and new tables are registered automatically. No rows are
        read, so a session with its own catalog can call this at any time to see the latest commits.
        """
        for layer in LAYERS:
            publish_folder(self.spark, f"{self.root}/{layer}")
        for table in self.tables().values():
            register_commit_view(self.spark, table.root, table.head())

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL that references tables as ``<layer>.<table>`` or ``<layer>_<table>``."""
        self.publish()
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def snapshot_folder(self, table_name: str) -> str:
        return self._filled(self.snapshots, table_name)

    def change_folder(self, table_name: str) -> str:
        return self._filled(self.changes, table_name)

    def progress_folder(self, task_name: str) -> str:
        return f"{self.root}/progress/{task_name}"

    def _filled(self, template: str, table_name: str) -> str:
        return template.replace("{table}", table_name).replace("{root}", self.root)

    def _table(self, path: str) -> Table:
        if path not in self._tables:
            self._tables[path] = Table(self.spark, f"{self.root}/{path}")
        return self._tables[path]

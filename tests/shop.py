"""A test lakehouse with two small synthetic tables, configured through the public API."""

import json
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tests.support import write_lines
from tidelake import Definitions, Job, Lakehouse

SCHEMA = (
    StructType().add("Code", "string").add("Edition", "integer").add("OP", "string")
)
TABLES = {"itens": "items", "lojas": "stores"}
SNAPSHOT = [("a", 1), ("b", 1), (None, 1)]


class ShopFixture:
    def __init__(self, spark: SparkSession, base_dir: Path):
        self.definitions = base_dir / "definitions"
        self.lake = Lakehouse(
            spark, f"{base_dir}/lake", definitions=Definitions(self.definitions)
        )
        self._files_sent = 0
        chains = []
        for bronze, silver in TABLES.items():
            query = f"select CODE as Id, edition\nfrom Bronze.shop.{bronze.upper()}"
            write_lines(self.definitions / f"bronze/{bronze}.json", SCHEMA.json())
            write_lines(self.definitions / f"silver/{silver}.sql", query)
            snapshot_path = f"{self.lake.snapshot_folder(bronze)}/all.csv"
            write_lines(snapshot_path, "Code;Edition", "a;1", "b;1", ";1")
            Path(self.lake.change_folder(bronze)).mkdir(parents=True)
            chains.append(
                {
                    "bronze": {"table": bronze, "key": "code", "order_by": "EDITION"},
                    "silver": [{"table": silver, "bronze_key": "cODE", "key": "id"}],
                }
            )
        write_lines(self.definitions / "job.json", json.dumps({"chains": chains}))
        self.job = Job.from_definitions(self.lake.definitions)
        self.bronze_task, self.silver_task = self.job.chain("itens").tasks
        self.bronze, self.silver = self.lake.bronze("itens"), self.lake.silver("items")

    def send(self, *lines: str, table: str = "itens") -> Path:
        """Atomically write a CDC file to the table's landing directory."""
        self._files_sent += 1
        path = Path(self.lake.change_folder(table)) / f"{self._files_sent}.csv"
        write_lines(path.with_name(".upload"), *lines)
        return path.with_name(".upload").rename(path)

    def commit(self, *lines: str) -> None:
        """Write a CDC file and merge it into the bronze table."""
        self.send(*lines)
        self.bronze_task.run(self.lake)

    def lose_progress(self, monkeypatch) -> None:
        root = self.lake.root
        monkeypatch.setattr(
            self.lake, "progress_folder", lambda task: f"{root}/elsewhere/{task}"
        )

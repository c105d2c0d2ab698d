"""Load the schemas and queries that define the tables of a lakehouse."""

import json
from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql.types import StructType

from tidelake.errors import DefinitionError
from tidelake.functions.changes import OP
from tidelake.functions.columns import exclude_names
from tidelake.operators.projection import Projection


@dataclass(frozen=True)
class Definitions:
    """A directory containing ``bronze/<table>.json``, ``silver/<table>.sql`` and ``job.json``."""

    folder: Traversable

    def bronze_tables(self) -> list[str]:
        names = (entry.name for entry in (self.folder / "bronze").iterdir())
        return sorted(
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )

    def schema(self, table: str) -> StructType:
        """Load a bronze table's declared schema, stored in Spark's JSON format."""
        return StructType.fromJson(json.loads(self.text(f"bronze/{table}.json")))

    def schemas(self) -> dict[str, StructType]:
        return {table: self.schema(table) for table in self.bronze_tables()}

    def fields(self, table: str) -> list[str]:
        """Return a bronze table's source database columns: all columns except ``op``."""
        return exclude_names(self.schema(table).names, [OP])

    def query(self, table: str) -> Projection:
        """Load a silver table's query."""
        return Projection.over_one_of(
            self.text(f"silver/{table}.sql"), self.bronze_tables()
        )

    def text(self, relative_path: str) -> str:
        try:
            return self.folder.joinpath(relative_path).read_text(encoding="utf-8")
        except FileNotFoundError as error:
            raise DefinitionError(f"{self.folder} has no {relative_path}") from error


# Table definitions for a loyalty programme: customers, transactions and product lines.
LOYALTY = Definitions(resources.files("tidelake") / "definitions")

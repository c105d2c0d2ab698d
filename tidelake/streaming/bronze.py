"""Bronze ingestion: load a source table's snapshot, then merge its CDC files incrementally."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelake.errors import DefinitionError
from tidelake.functions.changes import has_known_op, op_precedence
from tidelake.functions.columns import (
    ColumnNames,
    all_not_null,
    as_column_names,
    quoted,
)
from tidelake.lakehouse import Lakehouse
from tidelake.operators.latest import latest_per_key
from tidelake.operators.merge import change_file_rules, upsert_rules
from tidelake.sources.file_formats import Options, read_snapshot, stream_change_files
from tidelake.streaming.runner import MicroBatch, run_stream
from tidelake.tables.commits import Commit, Progress
from tidelake.tables.table import Table


class BronzeMode(StrEnum):
    """How the latest change for each key is merged into the target table."""

    # D deletes and U updates matched rows; I or U inserts an unmatched key.
    STANDARD = "standard"
    # Like STANDARD, but skips target rows whose ``order_by`` is later than the change's.
    GUARDED = "guarded"
    # Both I and U upsert. Changes with a null key or unknown op are dropped before deduplication.
    UPSERT = "upsert"


@dataclass(frozen=True)
class BronzeTask:
    """Ingestion task for one source table.

    Each batch is deduplicated by key, keeping the change with the highest ``order_by``. Ties go to
    the highest ``sequence``, an optional extra column in change files. If it is not set, deletes
    take precedence, then updates. ``computed`` adds columns as SQL expressions over the declared
    ones, ``folder_by`` is the table's partition column, and ``schema`` overrides its schema file.

    The task fails if its checkpoint is lost, because reprocessing all files would duplicate rows
    with a null key and reapply rolled-back deliveries. Set ``replay`` to reprocess them anyway.
    """

    table: str
    key: ColumnNames
    order_by: str
    sequence: str | None = None
    mode: BronzeMode = BronzeMode.STANDARD
    computed: Mapping[str, str] = field(default_factory=dict)
    folder_by: str | None = None
    file_format: str = "csv"
    snapshot_options: Options = field(default_factory=dict)
    change_options: Options = field(default_factory=dict)
    schema: StructType | None = None
    replay: bool = False

    def __post_init__(self) -> None:
        if self.mode not in list(BronzeMode):
            raise DefinitionError(
                f"the mode of {self.name} must be one of {', '.join(BronzeMode)}"
            )

    @property
    def name(self) -> str:
        return f"bronze_{self.table}"

    def target(self, lake: Lakehouse) -> Table:
        return lake.bronze(self.table)

    def run(self, lake: Lakehouse, every: str | None = None) -> StreamingQuery:
        """Load the snapshot if the table does not exist, then merge new change files as one batch.

        New columns in the declared schema are added to the table. If ``every`` is set, the task
        keeps running and polls for files at that trigger interval.
        """
        table = self.target(lake)
        if not table.exists():
            self.load_snapshot(lake)
        changes = self._changes(lake)
        declared_schema = self._declared(lake)
        computed_fields = [changes.schema[name] for name in self.computed]
        table.add_columns(StructType([*declared_schema, *computed_fields]))

        def merge_batch(batch: MicroBatch) -> None:
            if not self.replay:
                batch.require_sole_stream_of(table)
            if batch.is_new_to(table):
                self.merge(table, batch.rows, batch.progress)

        return run_stream(
            changes, table, lake.progress_folder(self.name), merge_batch, every
        )

    def load_snapshot(self, lake: Lakehouse) -> Commit:
        """Overwrite the table with its snapshot. The next run reprocesses all change files."""
        path = lake.snapshot_folder(self.table)
        schema = self._declared(lake)
        df = read_snapshot(
            lake.spark, path, schema, self.file_format, self.snapshot_options
        )
        return self.target(lake).load(self._with_computed(df), self.folder_by)

    def merge(
        self, table: Table, changes: DataFrame, progress: Progress | None = None
    ) -> Commit:
        """Deduplicate a batch to the latest change per key and merge it into ``table``."""
        guard_column = self.order_by if self.mode == BronzeMode.GUARDED else None
        rules = change_file_rules(self.key, guard_column)
        if self.mode == BronzeMode.UPSERT:
            changes = changes.filter(
                all_not_null(*as_column_names(self.key)) & has_known_op()
            )
            rules = upsert_rules(self.key)
        order_columns = [self.order_by, self.sequence or op_precedence()]
        return table.merge(
            latest_per_key(changes, self.key, order_columns), rules, progress
        )

    def _declared(self, lake: Lakehouse) -> StructType:
        return self.schema or lake.definitions.schema(self.table)

    def _changes(self, lake: Lakehouse) -> DataFrame:
        path = lake.change_folder(self.table)
        schema = StructType(list(self._declared(lake)))
        if self.sequence and self.sequence.lower() not in map(str.lower, schema.names):
            schema.add(self.sequence, "long")
        return self._with_computed(
            stream_change_files(
                lake.spark, path, schema, self.file_format, self.change_options
            )
        )

    def _with_computed(self, df: DataFrame) -> DataFrame:
        computed_exprs = [
            f"{expr} AS {quoted(name)}" for name, expr in self.computed.items()
        ]
        return df.selectExpr("*", *computed_exprs)

"""Slowly changing dimension (SCD) Type 2 history tables, maintained from a change feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lag, lead, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelake.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
)
from tidelake.operators.feed import get_current_images
from tidelake.operators.joins import union_all
from tidelake.operators.merge import sync_rules
from tidelake.streaming.runner import follow_feed
from tidelake.streaming.views import View
from tidelake.tables.commits import Progress
from tidelake.tables.table import Table

PERIOD_SCHEMA = "from_version BIGINT, to_version BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Scd2History:
    """SCD Type 2 history of the ``tracked`` columns of an unfiltered view.

    A validity period opens when a key appears or a tracked column changes, and closes at the next
    such change or at a delete. Its ``to_version`` and ``valid_to`` are null while it is open.
    """

    view: View
    tracked: Sequence[str]

    def maintain(
        self, table: Table, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Apply each new upstream commit to ``table`` as a separate commit."""
        view_schema = self.view.schema
        fields = [view_schema[name] for name in (self.view.key, *self.tracked)]
        table.create_if_absent(
            StructType([*fields, *StructType.fromDDL(PERIOD_SCHEMA)])
        )

        def apply_changes(changes: DataFrame, progress: Progress) -> None:
            states = self._steps(changes)
            open_periods = table.read(near=states.select(self.view.key)).filter(
                "to_version IS NULL"
            )
            periods = self._changed_periods(union_all([states, open_periods]))
            table.merge(periods, sync_rules([self.view.key, "from_version"]), progress)

        return follow_feed(
            self.view.feed, table, checkpoint_dir, apply_changes, every, singly=True
        )

    def _steps(self, changes: DataFrame) -> DataFrame:
        """Return the final state of each changed key in each commit."""
        latest_per_commit = get_current_images(
            changes, [self.view.bronze_key, COMMIT_VERSION]
        )
        return self.view.query.run_on_feed(latest_per_commit).select(
            self.view.key,
            *self.tracked,
            col(COMMIT_VERSION).alias("from_version"),
            col(COMMIT_TIMESTAMP).alias("valid_from"),
            CHANGE_TYPE,
        )

    def _changed_periods(self, states: DataFrame) -> DataFrame:
        """Return newly opened or closed periods. Each window has at most one row per commit."""
        key_window = Window.partitionBy(self.view.key).orderBy("from_version")
        not_deleted = ~col(CHANGE_TYPE).eqNullSafe(DELETE)
        state = when(not_deleted, struct(*self.tracked))
        end_columns = {
            "to_version": lead("from_version").over(key_window),
            "valid_to": lead("valid_from").over(key_window),
        }
        return (
            states.withColumn("_same", state.eqNullSafe(lag(state).over(key_window)))
            .filter("NOT _same")
            .withColumns(end_columns)
            .filter(not_deleted & (isnotnull(CHANGE_TYPE) | isnotnull("to_version")))
        )

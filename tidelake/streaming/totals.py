"""Maintain totals incrementally by applying each batch's deltas instead of recomputing them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.changes import row_count_delta
from tidelake.functions.columns import ColumnNames
from tidelake.operators.merge import additive_rules, sync_rules
from tidelake.session import cached
from tidelake.sources.feeds import ChangeFeed
from tidelake.streaming.runner import (
    UPSTREAM,
    MicroBatch,
    follow_feed,
    run_stream,
    get_unapplied_images,
)
from tidelake.tables.commits import Progress
from tidelake.tables.table import Table


@dataclass(frozen=True)
class IncrementalTotals:
    """Sums of ``measures`` grouped by ``groups``, maintained from an upstream change feed.

    Deletes and update preimages retract a row's contribution, and late rows update their group
    whenever they arrive. Null measures count as zero, and groups whose sums are all zero have no
    row. ``prepare`` is an optional row-wise transform that first filters or expands the changes.
    """

    feed: ChangeFeed
    groups: Mapping[str, Column]
    measures: Mapping[str, Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def maintain(
        self, table: Table, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Update ``table`` from the change feed with a streaming query."""
        self._create(table)

        def apply_changes(changes_df: DataFrame, progress: Progress) -> None:
            self._add(table, changes_df, progress)

        return follow_feed(
            self.feed, table, checkpoint_dir, apply_changes, trigger_interval
        )

    def catch_up(self, table: Table) -> None:
        """Apply pending commits to ``table`` in one batch, for callers that also write the feed."""
        self._create(table)
        latest_version = self.feed.version
        if (
            changes_df := get_unapplied_images(
                self.feed, UPSTREAM, latest_version, table
            )
        ) is not None:
            self._add(table, changes_df, {UPSTREAM: latest_version})

    def _create(self, table: Table) -> None:
        if not table.exists():
            table.create_if_absent(
                self._increments(self.feed.opening(self.feed.version)).schema
            )

    def _add(self, table: Table, changes_df: DataFrame, progress: Progress) -> None:
        rules = additive_rules(list(self.groups), list(self.measures))
        table.merge(self._increments(changes_df), rules, progress)

    def _increments(self, changes_df: DataFrame) -> DataFrame:
        if self.prepare:
            changes_df = self.prepare(changes_df)
        sums = [
            F.sum(row_count_delta() * coalesce(expr, lit(0))).alias(name)
            for name, expr in self.measures.items()
        ]
        return changes_df.groupBy(
            [expr.alias(name) for name, expr in self.groups.items()]
        ).agg(*sums)


def maintain_aggregate(
    aggregate_df: DataFrame,
    key: ColumnNames,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the groups each batch changes.

    All groups stay in Spark's state store, so this is best suited to low-cardinality aggregates.
    """
    table.create_if_absent(aggregate_df.schema)

    def upsert_batch(batch: MicroBatch) -> None:
        # The state store advances only if the batch is fully evaluated, even during a replay.
        with cached(batch.rows) as updates_df:
            if updates_df.count() and batch.is_new_to(table):
                table.merge(updates_df, sync_rules(key), batch.progress)

    return run_stream(
        aggregate_df,
        table,
        checkpoint_dir,
        upsert_batch,
        trigger_interval,
        output_mode="update",
    )

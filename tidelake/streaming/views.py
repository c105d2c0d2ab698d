"""Materialized silver views that filter or join, with exactly one row per current key.

Unlike in the standard silver merge, every change carries the new state of its key, so the result
does not depend on how commits are grouped into batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelake.functions.changes import CHANGE_TYPE, DELETE
from tidelake.operators.feed import get_current_images
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.latest import latest_per_key
from tidelake.operators.merge import sync_rules
from tidelake.operators.projection import Projection
from tidelake.session import cached
from tidelake.sources.feeds import ChangeFeed
from tidelake.streaming.runner import follow_feed, get_unapplied_images, watch_commits
from tidelake.tables.commits import Progress
from tidelake.tables.table import Table

KEEP = "_keep"


@dataclass(frozen=True)
class View:
    """A materialized ``query`` over a feed, passing ``bronze_key`` through unchanged as ``key``."""

    feed: ChangeFeed
    query: Projection
    bronze_key: str
    key: str

    @property
    def schema(self) -> StructType:
        source_df = self.feed.read(self.feed.version)
        self.query.require_row_wise(source_df)
        return self.query.run(source_df).schema

    def maintain(
        self, table: Table, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Update ``table``, upserting rows that pass the filter and deleting those that fail it."""
        table.create_if_absent(self.schema)

        def apply_changes(changes_df: DataFrame, progress: Progress) -> None:
            self.store(table, self.new_states(changes_df), progress)

        return follow_feed(
            self.feed, table, checkpoint_dir, apply_changes, trigger_interval
        )

    def new_states(self, changes_df: DataFrame) -> DataFrame:
        """Return one row per changed key; ``_keep`` is true if the key now belongs in the view."""
        current_df = get_current_images(changes_df, self.bronze_key)
        states_df = self.query.run(current_df, carry=[CHANGE_TYPE])
        if self.query.may_drop_rows:
            keys_df = current_df.select(col(self.bronze_key).alias(self.key))
            states_df = keys_df.join(states_df, self.key, "left")
        return states_df.withColumn(KEEP, col(CHANGE_TYPE) != DELETE).drop(CHANGE_TYPE)

    def store(self, table: Table, states_df: DataFrame, progress: Progress) -> None:
        table.merge(states_df, sync_rules(self.key, keep=f"change.{KEEP}"), progress)


@dataclass(frozen=True)
class JoinedView:
    """A view that enriches ``child`` rows with the ``attached`` columns of their ``parent`` row.

    The join key has the same name in both views. The ``flag`` column is true if the parent exists.
    """

    child: View
    parent: View
    attached: Sequence[str]
    flag: str

    def maintain(
        self,
        table: Table,
        parent_table: Table,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Update ``table`` from both feeds, storing the current parent rows in ``parent_table``.

        The join is recomputed only for child rows that changed or whose parent changed.
        """
        parent_table.create_if_absent(self.parent.schema)
        parent_fields = [parent_table.head().schema[name] for name in self.attached]
        child_schema = self.child.schema.add(self.flag, "boolean")
        table.create_if_absent(StructType([*child_schema, *parent_fields]))

        def on_commits(_: str, latest_versions: Progress) -> None:
            if (
                changes_df := _get_pending_images(
                    self.parent, "parent", latest_versions, parent_table
                )
            ) is not None:
                progress = {"parent": latest_versions["parent"]}
                self.parent.store(
                    parent_table, self.parent.new_states(changes_df), progress
                )
            if affected_dfs := self._affected_children(table, latest_versions):
                with cached(
                    latest_per_key(union_all(affected_dfs), self.child.key, ["_new"])
                ) as child_df:
                    self.child.store(
                        table,
                        self._with_parents(child_df, parent_table),
                        latest_versions,
                    )

        feeds = {"child": self.child.feed, "parent": self.parent.feed}
        return watch_commits(feeds, table, checkpoint_dir, on_commits, trigger_interval)

    def _affected_children(
        self, table: Table, latest_versions: Progress
    ) -> list[DataFrame]:
        affected_dfs = []
        if (
            changes_df := _get_pending_images(
                self.child, "child", latest_versions, table
            )
        ) is not None:
            affected_dfs.append(
                self.child.new_states(changes_df).withColumn("_new", lit(True))
            )
        if (
            changes_df := _get_pending_images(
                self.parent, "parent", latest_versions, table
            )
        ) is not None:
            changed_keys_df = changes_df.select(
                col(self.parent.bronze_key).alias(self.parent.key)
            ).distinct()
            stored_df = table.read(near=changed_keys_df.dropna())
            flag_cols = {KEEP: lit(True), "_new": lit(False)}
            affected_dfs.append(
                stored_df.drop(self.flag, *self.attached).withColumns(flag_cols)
            )
        return affected_dfs

    def _with_parents(self, child_df: DataFrame, parent_table: Table) -> DataFrame:
        join_key = self.parent.key
        parent_df = parent_table.read(near=child_df.select(join_key).distinct())
        parent_df = parent_df.select(
            join_key, *self.attached, lit(True).alias(self.flag)
        )
        return lookup_join(child_df, parent_df, join_key).fillna({self.flag: False})


def _get_pending_images(
    view: View, name: str, latest_versions: Progress, table: Table
) -> DataFrame | None:
    return (
        get_unapplied_images(view.feed, name, latest_versions[name], table)
        if name in latest_versions
        else None
    )

"""Process an entire batched change log at once instead of merging batch by batch.

Changes are first deduplicated to at most one row per key and batch. Window functions run over
those rows, so their partitions stay small even for skewed keys.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tidelake.functions.changes import OP, has_known_op
from tidelake.functions.columns import (
    ColumnNames,
    all_not_null,
    as_column_names,
    exclude_names,
)
from tidelake.operators.latest import latest_per_key
from tidelake.operators.merge import apply_changes, change_file_rules
from tidelake.session import checkpoint_to_parquet


@dataclass(frozen=True)
class ChangeLog:
    """Change records with an ``op``, an ingestion ``batch`` and a unique ``sequence`` number."""

    rows: DataFrame
    key: ColumnNames
    order_by: str
    sequence: str = "change_seq"
    batch: str = "batch_no"

    def only(self, *columns: str) -> "ChangeLog":
        """Prune the payload to ``columns``. Rows are ranked whole, so Spark cannot prune it later."""
        required_cols = [
            self.sequence,
            self.batch,
            *self._key,
            self.order_by,
            OP,
            *columns,
        ]
        return replace(
            self, rows=self.rows.drop(*exclude_names(self.rows.columns, required_cols))
        )

    def batch_numbers(self) -> list[int]:
        """Return the batch numbers in merge order, one per ingestion run."""
        return sorted(
            row[0] for row in self.rows.select(self.batch).distinct().collect()
        )

    def newest(self) -> DataFrame:
        """Return the latest change per key across all batches."""
        return latest_per_key(self.rows, self.key, [self.order_by, self.sequence])

    def winners(self) -> DataFrame:
        """Return the latest change per key in each batch, regardless of op."""
        return latest_per_key(
            self.rows, [self.batch, *self._key], [self.order_by, self.sequence]
        )

    def winners_of(self, batch_no: int) -> DataFrame:
        """Return the latest change per key in the given batch."""
        return replace(
            self, rows=self.rows.filter(col(self.batch) == batch_no)
        ).newest()

    def compacted(self) -> DataFrame:
        """Compact to at most two changes per key, equivalent on any table when merged by batch."""
        is_effective = col(self.batch).isin(col("_last_delete"), col("_last_write"))
        return (
            self._with_decisive_batches()
            .filter(is_effective)
            .select(*self.rows.columns)
        )

    def replay(self, snapshot: DataFrame) -> DataFrame:
        """Apply the log to ``snapshot`` in one merge, equivalent to merging each batch in order."""
        is_final = col(self.batch) == coalesce("_last_write", "_last_delete")
        is_reinserted = f"change._last_delete IS NOT NULL AND change.{OP} <> 'D'"
        rules = replace(change_file_rules(self.key), replace_when=is_reinserted)
        required_cols = [*exclude_names(snapshot.columns, [OP]), OP, "_last_delete"]
        # Checkpoint the changes because the merge reads them twice.
        changes = checkpoint_to_parquet(
            self._with_decisive_batches().filter(is_final).select(*required_cols)
        )
        return apply_changes(snapshot, changes, rules)

    def outcomes(self, snapshot: DataFrame) -> DataFrame:
        """Add each change's ``outcome`` and ``n_rows_changed`` under a batch-by-batch merge."""
        op = col(OP)
        prior_batches = self._earlier_batches()
        initial_counts = snapshot.groupBy(*self._key).agg(
            count("*").alias("_initial_rows")
        )
        previous_op = last(when(has_known_op(), op), ignorenulls=True).over(
            prior_batches
        )
        n_matched = (
            when(~all_not_null(*self._key) | (previous_op == "D"), 0)
            .when(bool_or(op == "D").over(prior_batches), 1)
            .otherwise(
                coalesce("_initial_rows", previous_op.isNotNull().cast("bigint"))
            )
        )
        is_matched = col("_rows_met") > 0
        outcome = (
            when(op == "D", when(is_matched, "deleted").otherwise("delete_ignored"))
            .when(op == "U", when(is_matched, "updated").otherwise("inserted"))
            .when(op == "I", when(is_matched, "insert_ignored").otherwise("inserted"))
            .otherwise("unknown_op")
        )
        outcomes_df = (
            self.winners()
            .join(initial_counts, list(self._key), "left")
            .withColumn("_rows_met", n_matched)
            .select(self.sequence, "_rows_met", outcome.alias("outcome"))
        )
        n_changed = (
            when(col("outcome").isin("updated", "deleted"), col("_rows_met"))
            .when(col("outcome") == "inserted", 1)
            .otherwise(0)
        )
        return self.rows.join(outcomes_df, self.sequence, "left").select(
            *self.rows.columns,
            coalesce("outcome", lit("superseded")).alias("outcome"),
            n_changed.alias("n_rows_changed"),
        )

    def stale(self) -> DataFrame:
        """Return deduplicated updates and deletes older than prior batches' ``newest_before``."""
        return (
            self.winners()
            .filter(all_not_null(*self._key) & has_known_op())
            .withColumn(
                "newest_before", F.max(self.order_by).over(self._earlier_batches())
            )
            .filter((col(OP) != "I") & (col(self.order_by) < col("newest_before")))
        )

    def hidden_by_order(self, fields: ColumnNames) -> DataFrame:
        """Find batches and keys whose latest change by ``order_by`` differs from the last to arrive.

        They are returned as the structs ``kept`` and ``last``, each with ``sequence`` and ``values``.
        """
        values = struct(*as_column_names(fields), OP).alias("values")
        change = struct(col(self.sequence).alias("sequence"), values)
        return (
            self.rows.filter(all_not_null(*self._key))
            .groupBy(self.batch, *self._key)
            .agg(
                max_by(change, struct(self.order_by, self.sequence)).alias("kept"),
                F.max(change).alias("last"),
            )
            .filter("kept.values IS DISTINCT FROM last.values")
        )

    @property
    def _key(self) -> tuple[str, ...]:
        return as_column_names(self.key)

    def _earlier_batches(self) -> WindowSpec:
        window = Window.partitionBy(*self._key).orderBy(self.batch)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_decisive_batches(self) -> DataFrame:
        """Add the batch numbers of each key's last delete and of the effective write after it.

        That write is the last update, or else the first insert, since inserts never overwrite.
        Null keys never match, so their deletes are no-ops and all of their writes take effect.
        """
        op = col(OP)
        batch = col(self.batch)
        has_key = all_not_null(*self._key)
        key_window = Window.partitionBy(*self._key)
        after_last_delete = col("_last_delete").isNull() | (batch > col("_last_delete"))
        last_write = coalesce(
            F.max(when(after_last_delete & (op == "U"), batch)).over(key_window),
            F.min(when(after_last_delete & (op == "I"), batch)).over(key_window),
        )
        return (
            self.winners()
            .filter(has_known_op())
            .withColumn(
                "_last_delete",
                F.max(when(has_key & (op == "D"), batch)).over(key_window),
            )
            .withColumn("_last_write", when(has_key, last_write).when(op != "D", batch))
        )

"""A stream-stream left interval join that never drops late rows.

Spark's built-in stream-stream outer join buffers unmatched rows until the watermark passes them,
so the last ones are never emitted. This join writes an unmatched row immediately and retracts it
if a match arrives in a later batch.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.columns import all_not_null, exclude_names
from tidelake.functions.times import time_bucket
from tidelake.operators.joins import union_all
from tidelake.operators.merge import sync_rules
from tidelake.session import cached
from tidelake.streaming.runner import MicroBatch, run_stream
from tidelake.tables.table import Table


@dataclass(frozen=True)
class StreamIntervalJoin:
    """Joins rows with the same ``key`` whose ``time`` differs by at most ``tolerance``.

    The streams must share only those two columns. ``left_id`` and ``right_id`` must be unique.
    """

    left: DataFrame
    right: DataFrame
    left_id: str
    right_id: str
    key: str
    time: str
    tolerance: timedelta

    def maintain(
        self,
        target: Table,
        state_table: Table,
        checkpoint_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Maintain one row per matched pair and one per unmatched left row in ``target``.

        ``state_table`` stores rows from both streams for later batches to join against.
        """
        combined_df = union_all([self.left, self.right])
        target.create_if_absent(combined_df.drop(self.time).schema)
        combined_df = combined_df.withColumn(
            "_slot", time_bucket(col(self.time), self.tolerance)
        )
        state_table.create_if_absent(combined_df.schema)

        def join_batch(batch: MicroBatch) -> None:
            batch.require_sole_stream_of(state_table)
            if batch.is_new_to(target):
                with cached(self._new_pairs(batch.rows, state_table)) as pairs:
                    rules = sync_rules(
                        [self.left_id, self.right_id], keep="change._keep"
                    )
                    target.merge(
                        self._changes(batch.rows, pairs), rules, batch.progress
                    )
            if batch.is_new_to(state_table):
                state_table.append(
                    batch.rows.filter(all_not_null(self.key)), batch.progress
                )

        return run_stream(combined_df, target, checkpoint_dir, join_batch, every)

    def _new_pairs(self, batch_df: DataFrame, state_table: Table) -> DataFrame:
        """Return the matched pairs that include at least one row from ``batch_df``.

        Adding the time bucket to the join key reduces skew and compares only rows close in time.
        """
        bucket = col("_slot")
        min_bucket, max_bucket = batch_df.agg(
            F.min(bucket) - 1, F.max(bucket) + 1
        ).first()
        state_df = state_table.read().filter(bucket.between(min_bucket, max_bucket))
        candidates = union_all([batch_df, state_df])
        return union_all(
            [self._pairs(batch_df, candidates), self._pairs(state_df, batch_df)]
        )

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        bucket = col("_slot")
        left = left.filter(isnotnull(self.left_id)).alias("l")
        right = right.filter(isnotnull(self.right_id))
        right = right.withColumn(
            "_slot", explode(sequence(bucket - 1, bucket + 1))
        ).alias("r")
        time_diff = F.abs(col(f"l.{self.time}") - col(f"r.{self.time}"))
        return (
            left.join(right, [self.key, "_slot"])
            .filter(time_diff <= lit(self.tolerance))
            .select(
                *(f"l.{name}" for name in self.left.columns),
                *(
                    f"r.{name}"
                    for name in exclude_names(self.right.columns, self.left.columns)
                ),
            )
        )

    def _changes(self, batch_df: DataFrame, pairs: DataFrame) -> DataFrame:
        matched_ids = pairs.select(self.left_id).distinct()
        unmatched_df = batch_df.filter(isnotnull(self.left_id)).join(
            matched_ids, self.left_id, "left_anti"
        )
        upserts = union_all([pairs, unmatched_df]).withColumn("_keep", lit(True))
        return union_all([upserts, matched_ids.withColumn("_keep", lit(False))])

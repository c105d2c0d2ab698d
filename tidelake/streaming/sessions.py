"""Sessionization that handles arbitrarily late events.

Spark's session windows require a watermark, which drops late events, and sort all events for a key
in one task. This module uses the stored sessions as state and pre-aggregates events by time bucket.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.columns import all_not_null
from tidelake.functions.times import time_bucket
from tidelake.operators.merge import sync_rules
from tidelake.streaming.runner import MicroBatch, run_stream
from tidelake.tables.table import Table


def maintain_sessions(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per session in ``table``; inactivity longer than ``gap`` ends a session."""
    events_df = events_df.filter(all_not_null(key, time_col)).select(key, time_col)
    table.create_if_absent(build_partial_sessions(events_df, key, time_col, gap).schema)

    def update_sessions(batch: MicroBatch) -> None:
        batch.require_sole_stream_of(table)
        if batch.is_new_to(table):
            stored_df = table.read(near=batch.rows.select(key).distinct())
            changes_df = compute_session_changes(
                stored_df,
                build_partial_sessions(batch.rows, key, time_col, gap),
                key,
                gap,
            )
            rules = sync_rules(
                [key, "session_start"], keep="change.session_end IS NOT NULL"
            )
            table.merge(changes_df, rules, batch.progress)

    return run_stream(
        events_df, table, checkpoint_dir, update_sessions, trigger_interval
    )


def build_partial_sessions(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events by key into time buckets of width ``gap``, which cannot span two sessions.

    This yields at most one row per key and bucket, regardless of the number of events.
    """
    return (
        events_df.groupBy(key, time_bucket(col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("n_events"),
        )
        .drop("_slot")
    )


def compute_session_changes(
    stored_df: DataFrame, partial_df: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Return the sessions ``partial_df`` starts or extends, and superseded ones with a null end."""
    key_window = Window.partitionBy(key).orderBy("session_start", "_stored")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    exceeds_gap = col("session_start") > F.max("session_end").over(
        preceding_window
    ) + lit(gap)
    segments_df = (
        partial_df.withColumn("_stored", lit(False))
        .unionByName(stored_df.withColumn("_stored", lit(True)))
        .withColumn("_after_pause", exceeds_gap)
        .withColumn("_session", count_if("_after_pause").over(key_window))
    )
    sessions_df = (
        segments_df.groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("_start"),
            F.max("session_end").alias("_end"),
            F.sum("n_events").alias("n_events"),
            collect_list(when(col("_stored"), col("session_start"))).alias(
                "_old_starts"
            ),
            bool_and("_stored").alias("_untouched"),
        )
        .filter("NOT _untouched")
        .withColumn(
            "session_start", explode(array_union(array("_start"), "_old_starts"))
        )
    )
    session_end = when(col("session_start") == col("_start"), col("_end"))
    return sessions_df.select(
        key, "session_start", session_end.alias("session_end"), "n_events"
    )

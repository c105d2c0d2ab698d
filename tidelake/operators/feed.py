"""Operators on change data feeds: the row images that commits add to and remove from a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tidelake.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    FEED_SEQ,
    INSERT,
    OP,
    POSTIMAGE,
    PREIMAGE,
    row_count_delta,
)
from tidelake.functions.columns import ColumnNames, all_not_null, as_column_names
from tidelake.functions.times import timestamp_literal
from tidelake.operators.joins import lookup_join
from tidelake.operators.latest import latest_per_key
from tidelake.operators.multiset import COPIES, expand_copies


def get_latest_images(feed: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the latest image per key for a downstream merge, excluding pre-images."""
    order_by = [COMMIT_TIMESTAMP, COMMIT_VERSION, *_sequence_columns(feed)]
    return latest_per_key(feed.filter(f"{CHANGE_TYPE} <> '{PREIMAGE}'"), key, order_by)


def get_current_images(feed: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the last insert, post-image or delete of each non-null key, by commit order."""
    is_eligible = col(CHANGE_TYPE).isin(INSERT, POSTIMAGE, DELETE) & all_not_null(
        *as_column_names(key)
    )
    return latest_per_key(
        feed.filter(is_eligible), key, [COMMIT_VERSION, *_sequence_columns(feed)]
    )


def replay_feed_with_counts(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replay the feed and return each remaining distinct row with its ``_copies`` count."""
    counts = feed.groupBy(*fields).agg(F.sum(row_count_delta()).alias(COPIES))
    return counts.filter(col(COPIES) > 0)


def get_snapshot_at_version(
    feed: DataFrame, fields: Sequence[str], version: int | None
) -> DataFrame:
    """Return the table snapshot as of ``version``; empty if there is no such version."""
    return expand_copies(
        replay_feed_with_counts(feed.filter(col(COMMIT_VERSION) <= version), fields)
    )


def version_at(feed: DataFrame, timestamp: datetime) -> int | None:
    """Return the highest version committed at or before ``timestamp``."""
    committed = feed.filter(col(COMMIT_TIMESTAMP) <= timestamp_literal(timestamp))
    return committed.agg(F.max(COMMIT_VERSION)).first()[0]


def compute_net_changes(
    feed: DataFrame, key: ColumnNames, fields: Sequence[str], since: int
) -> DataFrame:
    """Return the net insert, update or delete per key from version ``since`` to the latest.

    Null keys are excluded, and a duplicate key is represented by its maximum row.
    """
    key = as_column_names(key)
    counts = (
        feed.filter(all_not_null(*key))
        .groupBy(*fields)
        .agg(
            F.sum(when(col(COMMIT_VERSION) <= since, row_count_delta())).alias("_old"),
            F.sum(row_count_delta()).alias("_new"),
        )
    )
    old, new = col("_old"), col("_new")
    states = counts.groupBy(*key).agg(
        F.max(when(old > 0, struct(*fields))).alias("_old"),
        F.max(when(new > 0, struct(*fields))).alias("_new"),
    )
    op = when(old.isNull(), "I").when(new.isNull(), "D").otherwise("U")
    changed = states.filter(~old.eqNullSafe(new))
    return changed.select(coalesce(new, old).alias("row"), op.alias(OP)).select(
        "row.*", OP
    )


def assign_change_types(
    changes: DataFrame, key: ColumnNames, entering: Column
) -> DataFrame:
    """Assign change types to rows; ``entering`` is true for added rows and false for removed ones.

    A key with both is published as an update, because downstream consumers would ignore the insert
    in a delete and insert of the same key.
    """
    updated_keys = (
        changes.groupBy(*as_column_names(key))
        .agg((bool_or(entering) & bool_or(~entering)).alias("_updated"))
        .filter("_updated")
    )
    change_type = when(col("_updated"), when(entering, POSTIMAGE).otherwise(PREIMAGE))
    change_type = change_type.when(entering, INSERT).otherwise(DELETE)
    return (
        lookup_join(changes, updated_keys, key)
        .withColumn(CHANGE_TYPE, change_type)
        .drop("_updated")
    )


def get_column_changes(
    feed: DataFrame, key: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    """Return old and new values per update and changed column; ``columns`` must share a type."""
    key = as_column_names(key)
    image = struct(*_sequence_columns(feed), *columns)
    image_pairs = (
        feed.filter(all_not_null(*key) & col(CHANGE_TYPE).isin(PREIMAGE, POSTIMAGE))
        .groupBy(*key, COMMIT_VERSION)
        .agg(
            F.max(when(col(CHANGE_TYPE) == PREIMAGE, image)).alias("_old"),
            F.max(when(col(CHANGE_TYPE) == POSTIMAGE, image)).alias("_new"),
        )
        .filter(all_not_null("_old", "_new"))
    )
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col("_old")[name].alias("old_value"),
            col("_new")[name].alias("new_value"),
        )
        for name in columns
    ]
    unpivoted = image_pairs.select(*key, COMMIT_VERSION, inline(array(*column_structs)))
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def summarize_commits(feeds: DataFrame, table_col: str) -> DataFrame:
    """Return each commit's change counts and resulting row count, per feed in ``table_col``."""
    change_type = col(CHANGE_TYPE)
    commits = feeds.groupBy(table_col, COMMIT_VERSION).agg(
        F.max(COMMIT_TIMESTAMP).alias("committed_at"),
        count_if(change_type == INSERT).alias("n_inserted"),
        count_if(change_type == POSTIMAGE).alias("n_updated"),
        count_if(change_type == DELETE).alias("n_deleted"),
    )
    net_rows = col("n_inserted") - col("n_deleted")
    window = Window.partitionBy(table_col).orderBy(COMMIT_VERSION)
    return commits.withColumn("n_rows_after", F.sum(net_rows).over(window))


def check_feed_integrity(
    feed: DataFrame, key: ColumnNames, fields: Sequence[str]
) -> DataFrame:
    """Count inconsistencies per commit caused by missing or duplicate row images.

    ``n_unpaired`` counts the pre- and post-images with no counterpart for their key, and
    ``n_removed_absent`` counts the images that remove a row that was not in the table.
    """
    is_update = col(CHANGE_TYPE).isin(PREIMAGE, POSTIMAGE)
    row_stats = feed.groupBy(*fields, COMMIT_VERSION).agg(
        count("*").alias("n_images"),
        count_if(row_count_delta() == 0).alias("n_unknown_type"),
        F.sum(row_count_delta()).alias("_growth"),
        count_if(row_count_delta() > 0).alias("_added"),
        F.sum(when(is_update, row_count_delta()).otherwise(0)).alias("_excess"),
    )
    # Aggregation leaves each distinct row once per commit, so duplicates cannot skew the window.
    window = Window.partitionBy(*fields).orderBy(COMMIT_VERSION)
    shortfall = greatest(-F.min("_left").over(window), lit(0))
    previous_shortfall = lag("_shortfall", default=0).over(window)
    key_stats = (
        row_stats.withColumn("_left", F.sum("_growth").over(window) - col("_added"))
        .withColumn("_shortfall", shortfall)
        .withColumn("n_removed_absent", col("_shortfall") - previous_shortfall)
        .groupBy(*as_column_names(key), COMMIT_VERSION)
        .agg(
            *_sum_columns("n_images", "n_unknown_type", "n_removed_absent"),
            F.abs(F.sum("_excess")).alias("n_unpaired"),
        )
    )
    counts = _sum_columns(
        "n_images", "n_unknown_type", "n_unpaired", "n_removed_absent"
    )
    return key_stats.groupBy(COMMIT_VERSION).agg(*counts)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _sequence_columns(feed: DataFrame) -> list[str]:
    return [FEED_SEQ] if FEED_SEQ in feed.columns else []

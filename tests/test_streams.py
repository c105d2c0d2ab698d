"""Tests that stream-maintained tables recover from failures before and after a commit."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import row_multiset, create_df
from tidelake import Table
from tidelake.errors import MissingCheckpointError
from tidelake.operators.projection import Projection
from tidelake.plans.drills import FailurePoint, stopping
from tidelake.sources.deliveries import Deliveries, deliver_batches
from tidelake.sources.feeds import RecordedFeed
from tidelake.sources.file_formats import stream_change_files
from tidelake.streaming.archive import archive_stream, deduplicate_stream
from tidelake.streaming.history import Scd2History
from tidelake.streaming.matching import StreamIntervalJoin
from tidelake.streaming.sessions import maintain_sessions
from tidelake.streaming.totals import IncrementalTotals, maintain_aggregate
from tidelake.streaming.views import JoinedView, View

HALF_HOUR = timedelta(minutes=30)


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2025, 7, 1) + timedelta(minutes=minute)


@pytest.fixture
def progress(tmp_path) -> str:
    return f"{tmp_path}/progress"


@pytest.fixture
def interrupted(table):
    """Run a job three times: fail before its commit to ``table``, fail after it, then succeed."""

    def run_with_failures(job) -> None:
        for failure_point in FailurePoint:
            with stopping(table, failure_point):
                job()
        job()

    return run_with_failures


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory for a ``(batch_no, id, key, minute)`` stream and its file deliveries."""

    def create_stream(rows: list[tuple], name: str = "landing"):
        timestamped_rows = [(*row[:-1], timestamp_at_minute(row[-1])) for row in rows]
        changes = create_df(
            spark,
            timestamped_rows,
            "batch_no INT, id INT, key STRING, time TIMESTAMP_NTZ",
        )
        deliveries = Deliveries.of_rows(changes, f"{tmp_path}/{name}")
        stream = stream_change_files(
            spark, deliveries.landing, changes.schema, "parquet"
        )
        return stream.drop("batch_no"), deliveries

    return create_stream


@pytest.fixture
def view(spark, tmp_path):
    """Return a factory for a view over ``(key, value, change type, version)`` change records."""

    def create_view(changes: list[tuple], sql: str, key: str = "key") -> View:
        rows = [
            (*change, timestamp_at_minute(change[-1]), seq)
            for seq, change in enumerate(changes)
        ]
        schema = """key INT, value INT, _change_type STRING, _commit_version BIGINT,
                     _commit_timestamp TIMESTAMP_NTZ, feed_seq BIGINT"""
        feed = RecordedFeed(
            create_df(spark, rows, schema), ["key", "value"], f"{tmp_path}/{key}"
        )
        return View(feed, Projection.over_one_of(sql, ["t"]), "key", key)

    return create_view


def test_archive_ingests_each_file_exactly_once(arriving, table, progress, interrupted):
    stream, deliveries = arriving([(1, 1, "a", 0), (1, 1, "a", 0), (2, 2, None, 0)])

    for _ in deliver_batches(deliveries):
        interrupted(lambda: archive_stream(stream, table, progress))

    assert row_multiset(table.read().select("id")) == row_multiset([(1,), (1,), (2,)])
    with pytest.raises(MissingCheckpointError):
        archive_stream(stream, table, f"{progress}-lost")


def test_deduplication_keeps_first_record_per_key(
    arriving, table, progress, interrupted
):
    rows = [
        (1, 6, "a", 0),
        (1, 5, "a", 0),
        (1, 7, None, 0),
        (2, 1, "a", 0),
        (2, 2, None, 0),
    ]
    stream, deliveries = arriving([*rows, (2, 3, "b", 0)])

    for _ in deliver_batches(deliveries):
        interrupted(lambda: deduplicate_stream(stream, "key", ["id"], table, progress))

    assert row_multiset(table.read().select("id")) == row_multiset([(5,), (7,), (3,)])


def test_late_event_merges_two_existing_sessions(
    arriving, table, progress, interrupted
):
    stream, deliveries = arriving(
        [(1, 1, "a", 0), (1, 2, "a", 60), (1, 3, "a", 91), (2, 4, "a", 30)]
    )

    for _ in deliver_batches(deliveries):
        interrupted(
            lambda: maintain_sessions(stream, "key", "time", HALF_HOUR, table, progress)
        )

    expected = [
        ("a", timestamp_at_minute(0), timestamp_at_minute(60), 3),
        ("a", timestamp_at_minute(91), timestamp_at_minute(91), 1),
    ]
    assert row_multiset(table.read()) == row_multiset(expected)


def test_materialized_aggregate_does_not_double_count(
    arriving, table, progress, interrupted
):
    stream, deliveries = arriving([(1, 1, "a", 0), (1, 2, None, 0), (2, 3, None, 0)])

    for _ in deliver_batches(deliveries):
        interrupted(
            lambda: maintain_aggregate(
                stream.groupBy("key").count(), "key", table, progress
            )
        )

    assert row_multiset(table.read()) == row_multiset([("a", 1), (None, 2)])


def test_interval_join_matches_rows_in_earlier_and_later_batches(
    arriving, table, progress, interrupted
):
    left, left_deliveries = arriving(
        [(1, 1, "a", 0), (1, 2, "b", 0), (2, 3, "c", 30), (2, 4, None, 0)], "l"
    )
    right_rows = [
        (2, 5, "a", 30),
        (2, 6, "a", -30),
        (2, 7, "b", 31),
        (1, 8, "c", 0),
        (2, 9, None, 0),
    ]
    right, right_deliveries = arriving(right_rows, "r")
    right = right.withColumnRenamed("id", "partner")
    interval_join = StreamIntervalJoin(
        left, right, "id", "partner", "key", "time", HALF_HOUR
    )
    state_table = Table(table.spark, f"{table.root}-arrivals")

    for _ in deliver_batches(left_deliveries, right_deliveries):
        interrupted(lambda: interval_join.maintain(table, state_table, progress))

    pairs = table.read().select("id", "partner")
    assert row_multiset(pairs) == row_multiset(
        [(1, 5), (1, 6), (2, None), (3, 8), (4, None)]
    )


def test_incremental_totals_handle_group_key_update(view, table, progress, interrupted):
    changes = [
        (1, 5, "insert", 0),
        (1, 5, "update_preimage", 1),
        (None, 7, "update_postimage", 1),
    ]
    feed = view(changes, "SELECT * FROM t").feed
    totals = IncrementalTotals(feed, {"key": col("key")}, {"total": col("value")})

    interrupted(lambda: totals.maintain(table, progress))
    feed.release(1)
    interrupted(lambda: totals.maintain(table, progress))
    totals.maintain(table, f"{progress}-lost")

    assert row_multiset(table.read()) == row_multiset([(None, 7)])


def test_scd2_history_is_idempotent_on_commit_replay(
    view, table, progress, interrupted
):
    change_types = [
        "insert",
        "update_postimage",
        "update_postimage",
        "delete",
        "insert",
    ]
    changes = [
        (1, value, change_type, version)
        for version, (value, change_type) in enumerate(
            zip([5, 5, 6, 6, 6], change_types)
        )
    ]
    history = Scd2History(view(changes, "SELECT * FROM t"), ["value"])

    history.maintain(table, progress)
    history.view.feed.release(1)
    history.maintain(table, progress)
    history.view.feed.release(2, 3, 4)
    interrupted(lambda: history.maintain(table, progress))

    periods = table.read().select("value", "from_version", "to_version")
    assert row_multiset(periods) == row_multiset([(5, 0, 2), (6, 2, 3), (6, 4, None)])


def test_parent_change_updates_existing_child_rows(view, table, progress, interrupted):
    child_changes = [(key, key * 10, "insert", 0) for key in (1, 2, 3)] + [
        (3, 0, "update_postimage", 1)
    ]
    parent_changes = [(10, 1, "insert", 0), (10, 1, "delete", 1), (20, 2, "insert", 1)]
    joined_view = JoinedView(
        view(
            child_changes,
            "SELECT key AS child, value AS parent FROM t WHERE value > 0",
            "child",
        ),
        view(parent_changes, "SELECT key AS parent, value FROM t", "parent"),
        attached=["value"],
        flag="found",
    )
    parent_table = Table(table.spark, f"{table.root}-parents")

    joined_view.maintain(table, parent_table, progress)
    for side in (joined_view.parent, joined_view.child):
        side.feed.release(1)
        interrupted(lambda: joined_view.maintain(table, parent_table, progress))

    assert row_multiset(table.read()) == row_multiset(
        [(1, 10, False, None), (2, 20, True, 2)]
    )

"""Tests for table versioning, the change feed, maintenance and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import row_multiset, create_df
from tidelake import Table
from tidelake.errors import (
    ConcurrentWriteError,
    DefinitionError,
    TableNotFoundError,
    VersionUnavailableError,
)
from tidelake.operators.feed import get_snapshot_at_version
from tidelake.operators.merge import change_file_rules
from tidelake.plans.drills import FailurePoint, stopping
from tidelake.tables import commits
from tidelake.tables import table as table_module
from tidelake.tables.maintenance import expire_versions, repair, restore

ROW_SCHEMA = "k STRING, v INT"
FIRST = [("a", 1), ("a", 1), ("b", 1), ("c", 1), (None, 1)]
CHANGES = [
    ("a", 2, "U"),
    ("b", None, "D"),
    ("c", 2, "I"),
    ("d", 2, "U"),
    (None, 2, "I"),
]
SECOND_VERSION_ROWS = [("a", 2), ("a", 2), ("c", 1), ("d", 2), (None, 1), (None, 2)]


def merge(table: Table, changes: list[tuple], schema: str = ROW_SCHEMA):
    return table.merge(
        create_df(table.spark, changes, f"{schema}, op STRING"), change_file_rules("k")
    )


def get_latest_changes(table: Table):
    return row_multiset(
        table.changes(after=table.version - 1).select("k", "v", "_change_type")
    )


def list_parquet_files(table: Table) -> set[Path]:
    return set(Path(table.root).rglob("*.parquet"))


@pytest.fixture
def loaded(spark, table) -> Table:
    table.load(create_df(spark, FIRST, ROW_SCHEMA))
    return table


@pytest.mark.parametrize(
    "large_from, max_broadcast",
    [(10**9, 100), (1, 100), (1, 0)],
    ids=["small table", "large table", "large table with many removals"],
)
def test_merge_strategies_produce_same_versions_and_change_feed(
    loaded, monkeypatch, large_from, max_broadcast
):
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", large_from)
    monkeypatch.setattr(commits, "MAX_BROADCAST_REMOVALS", max_broadcast)

    merge(loaded, CHANGES)
    merge(loaded, [("a", None, "D"), ("b", 3, "I"), ("d", 3, "U"), (None, None, "D")])

    third_version_rows = [("b", 3), ("c", 1), ("d", 3), (None, 1), (None, 2)]
    reopened = Table(loaded.spark, loaded.root)
    for version, rows in enumerate([FIRST, SECOND_VERSION_ROWS, third_version_rows]):
        assert row_multiset(reopened.read(version)) == row_multiset(rows)
        assert row_multiset(
            get_snapshot_at_version(reopened.changes(), ["k", "v"], version)
        ) == row_multiset(rows)


def test_merge_raises_on_missing_or_dropped_table(spark, table):
    with pytest.raises(TableNotFoundError, match="load it first"):
        merge(table, CHANGES)
    table.load(create_df(spark, FIRST, ROW_SCHEMA))
    table.drop()

    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        merge(table, CHANGES)


def test_load_replaces_rows_schema_and_history(spark, loaded):
    merge(loaded, CHANGES)

    loaded.load(create_df(spark, [(1.5,)], "other DOUBLE"))

    assert row_multiset(loaded.read()) == row_multiset([(1.5,)])
    assert [commit.version for commit in loaded.history()] == [2]
    with pytest.raises(VersionUnavailableError, match="loaded anew"):
        loaded.changes(after=1)


def test_readers_ignore_uncommitted_files(loaded):
    files_before = list_parquet_files(loaded)

    with stopping(loaded, FailurePoint.BEFORE_COMMIT):
        merge(loaded, CHANGES)

    assert list_parquet_files(loaded) > files_before
    assert row_multiset(loaded.read()) == row_multiset(
        FIRST
    ) and loaded.changes().count() == len(FIRST)


def test_rejects_concurrent_commit_of_same_version(spark, loaded):
    stale_commit = loaded.head().successor("compact")
    merge(Table(spark, loaded.root), CHANGES)

    with pytest.raises(ConcurrentWriteError):
        loaded.log.publish(stale_commit)
    assert row_multiset(loaded.read()) == row_multiset(SECOND_VERSION_ROWS)


def test_resolves_version_by_timestamp(loaded):
    commit_times = [
        datetime.fromisoformat(commit.committed_at)
        for commit in (loaded.head(), loaded.compact())
    ]

    assert [loaded.version_at(ts) for ts in (*commit_times, datetime.max)] == [0, 1, 1]
    with pytest.raises(VersionUnavailableError):
        loaded.version_at(datetime(2000, 1, 1))


def test_add_columns_does_not_rewrite_data_files(spark, loaded):
    merge(loaded, CHANGES)
    files_before = list_parquet_files(loaded)
    evolved_schema = "k STRING, extra INT, v INT"

    loaded.add_columns(create_df(spark, [], evolved_schema).schema)
    assert list_parquet_files(loaded) == files_before
    merge(loaded, [("c", 7, 3, "U")], evolved_schema)

    assert row_multiset(loaded.read().filter("extra IS NOT NULL")) == row_multiset(
        [("c", 7, 3)]
    )
    assert row_multiset(loaded.read(1)) == row_multiset(SECOND_VERSION_ROWS)
    assert row_multiset(
        get_snapshot_at_version(loaded.changes(), ["k", "extra", "v"], 3)
    ) == row_multiset(loaded.read())
    with pytest.raises(DefinitionError, match="drop or retype"):
        loaded.add_columns(create_df(spark, [], "k STRING, extra INT, v STRING").schema)


def test_restore_creates_new_commit_with_inverse_changes(loaded):
    merge(loaded, CHANGES)
    loaded.compact()

    restore(loaded, 0, "k")

    assert row_multiset(loaded.read()) == row_multiset(FIRST) and row_multiset(
        loaded.read(1)
    ) == row_multiset(SECOND_VERSION_ROWS)
    assert get_latest_changes(loaded) == row_multiset(
        [("a", 2, "update_preimage"), ("a", 1, "update_postimage")] * 2
        + [("b", 1, "insert"), ("d", 2, "delete"), (None, 2, "delete")]
    )
    restore(loaded, 1, "k")
    assert row_multiset(loaded.read()) == row_multiset(SECOND_VERSION_ROWS)


def test_repair_rewrites_only_mismatched_keys(spark, loaded):
    expected_df = create_df(
        spark, [("a", 1), ("c", 1), ("d", 5), (None, 1)], ROW_SCHEMA
    )

    repair(loaded, expected_df, "k")

    assert row_multiset(loaded.read()) == row_multiset(expected_df)
    assert get_latest_changes(loaded) == row_multiset(
        [("a", 1, "update_preimage")] * 2
        + [("a", 1, "update_postimage"), ("b", 1, "delete"), ("d", 5, "insert")]
    )
    repair(loaded, expected_df, "k")
    assert not get_latest_changes(loaded)


def test_compaction_and_expiry_remove_files_and_preserve_rows(loaded):
    merged = merge(loaded, CHANGES)

    compacted = loaded.compact()
    assert compacted.n_files < merged.n_files and not get_latest_changes(loaded)
    expiry = expire_versions(loaded)

    assert (
        len(list_parquet_files(loaded)) == 1
        and len(expiry.freed) == 2
        and not expiry.reclaimable
    )
    assert (
        row_multiset(loaded.read())
        == row_multiset(loaded.read(compacted.version))
        == row_multiset(SECOND_VERSION_ROWS)
    )
    with pytest.raises(VersionUnavailableError, match="has expired"):
        loaded.read(merged.version)


def test_expiry_lists_folders_from_earlier_runs_without_deleting_them(spark, loaded):
    merge(loaded, CHANGES)
    reopened = Table(spark, loaded.root)
    reopened.compact()
    files_before = list_parquet_files(loaded)

    expiry = expire_versions(reopened)

    assert (
        list_parquet_files(loaded) == files_before
        and not expiry.freed
        and len(expiry.reclaimable) == 2
    )


def test_compacts_small_commits_without_rewriting_base_files(loaded, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PENDING_FOLDERS", 3)
    base = loaded.head().base

    for value in range(2, 8):
        assert len(merge(loaded, [("b", value, "U")]).pending) < 3
        assert get_latest_changes(loaded).total() == 2
    expire_versions(loaded)

    assert loaded.head().base == base
    assert row_multiset(loaded.read()) == row_multiset(
        [*FIRST[:2], ("b", 7), *FIRST[3:]]
    )


def test_compacts_into_base_when_pending_changes_exceed_base_size(loaded, monkeypatch):
    loaded.compact()
    monkeypatch.setattr(table_module, "FILE_BYTES", 1)

    assert not merge(loaded, CHANGES).pending
    assert (
        row_multiset(loaded.read()) == row_multiset(SECOND_VERSION_ROWS)
        and get_latest_changes(loaded).total() == 7
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    january, february, march, april, may = (
        date(2025, month, 1) for month in range(1, 6)
    )
    rows = [("stays", january), ("moves", february), ("goes", march), ("undated", None)]
    schema = "k STRING, month DATE"
    load_commit = table.load(create_df(spark, rows, schema), folder_by="MONTH")

    changes = [
        ("stays", may, "I"),
        ("moves", april, "U"),
        ("goes", None, "D"),
        ("new", None, "I"),
    ]
    merge_commit = merge(table, changes, schema)

    expected = row_multiset(
        [("stays", january), ("moves", april), ("undated", None), ("new", None)]
    )
    assert row_multiset(table.read()) == expected and row_multiset(
        table.read(0)
    ) == row_multiset(rows)
    [unchanged_partition] = set(load_commit.base) & set(merge_commit.base)
    assert (
        unchanged_partition.path.endswith("month=2025-01-01")
        and len(merge_commit.base) == 3
    )
    assert (
        not expire_versions(table).reclaimable
        and row_multiset(table.read()) == expected
    )
    assert (
        table.compact().n_files <= merge_commit.n_files
        and row_multiset(table.read()) == expected
    )


def test_partitioning_preserves_column_order(spark, table):
    table.load(create_df(spark, [(2025, "a")], "year INT, k STRING"), folder_by="year")

    assert row_multiset(table.read()) == row_multiset([(2025, "a")])


def test_partition_column_must_be_date_or_integer(spark, table):
    with pytest.raises(DefinitionError):
        table.load(create_df(spark, FIRST, ROW_SCHEMA), folder_by="k")

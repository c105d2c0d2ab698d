"""Query tests on small inputs with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.support import row_multiset, create_df
from tidelake.operators.feed import check_feed_integrity
from tidelake.queries import merges

CUSTOMER_SCHEMA = "idcliente STRING, flbluesky INT, dtatualizacao TIMESTAMP_NTZ"
INSERT = "insert"
DELETE = "delete"
BEFORE = "update_preimage"
AFTER = "update_postimage"


def day(day_of_month: int) -> datetime:
    return datetime(2025, 7, day_of_month)


@pytest.fixture
def customers(spark, tmp_path):
    """Return a helper that runs a query on a customer snapshot and the given CDC records.

    The snapshot contains customers a, b and c, all last updated on day 1.
    """

    def run_query(query, changes: list[tuple]):
        snapshot_df = create_df(
            spark, [(key, 1, day(1)) for key in "abc"], CUSTOMER_SCHEMA
        )
        snapshot_df.write.parquet(f"{tmp_path}/clientes_full.parquet")
        cdc_rows = [
            (seq, *change, day(20 + change[-1])) for seq, change in enumerate(changes)
        ]
        cdc_schema = f"change_seq BIGINT, {CUSTOMER_SCHEMA}, op STRING, batch_no INT, arrived_at TIMESTAMP_NTZ"
        create_df(spark, cdc_rows, cdc_schema).write.parquet(
            f"{tmp_path}/clientes_cdc.parquet"
        )
        return row_multiset(
            query(spark, str(tmp_path)).select("idcliente", "flbluesky")
        )

    return run_query


@pytest.mark.parametrize(
    "changes, values",
    [
        ([], [None] * 3),
        ([("a", 7, day(2), "U", 4), ("b", 8, day(2), "U", 5)], [7, 8, None]),
    ],
)
def test_added_column_is_null_in_snapshot_without_early_batches(
    customers, changes, values
):
    actual = customers(merges.merge_with_added_column, changes)

    assert actual == row_multiset(list(zip("abc", values, strict=True)))


def test_delete_with_null_timestamp_wins_until_later_write(customers):
    changes = [
        ("a", 2, day(2), "U", 1),
        ("a", None, None, "D", 1),
        ("b", None, None, "D", 1),
        ("a", 3, day(3), "U", 2),
        ("b", 4, day(22), "I", 2),
    ]

    assert customers(merges.merge_last_writer_wins, changes) == row_multiset(
        [("b", 4), ("c", 1)]
    )


def test_feed_integrity_flags_removals_of_rows_missing_before_commit(spark):
    commits = [
        [("a", INSERT)],
        [("a", BEFORE), ("a", AFTER), ("b", BEFORE), ("b", AFTER)],
        [("a", DELETE), ("a", DELETE), ("b", DELETE)],
        [("a", INSERT), ("b", AFTER), ("b", None)],
        [("a", DELETE)],
    ]
    feed_rows = [
        (*change, version)
        for version, commit in enumerate(commits)
        for change in commit
    ]
    feed_df = create_df(
        spark, feed_rows, "k STRING, _change_type STRING, _commit_version BIGINT"
    )

    result_df = check_feed_integrity(feed_df, "k", ["k"])

    assert result_df.columns[2:] == ["n_unknown_type", "n_unpaired", "n_removed_absent"]
    assert row_multiset(result_df.drop("n_images")) == row_multiset(
        [(0, 0, 0, 0), (1, 0, 0, 1), (2, 0, 0, 1), (3, 1, 1, 0), (4, 0, 0, 0)]
    )

"""Test the merge operators case by case and against a pure Python reference implementation."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import row_multiset, create_df
from tidelake.functions.changes import op_precedence
from tidelake.operators.change_log import ChangeLog
from tidelake.operators.latest import earliest_per_key, latest_per_key
from tidelake.operators.merge import (
    additive_rules,
    apply_changes,
    change_file_rules,
    feed_rules,
    last_write_wins_rules,
    row_changes,
    upsert_rules,
)

ROW_SCHEMA = "k STRING, v INT"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, op STRING"
CHANGE_LOG_SCHEMA = f"change_seq BIGINT, batch_no INT, {CHANGE_SCHEMA}"


def merge_and_verify(
    spark, rows, changes, rules, change_schema=CHANGE_SCHEMA
) -> Counter:
    """Merge the changes and verify that replaying the change feed matches under both query plans."""
    target_df = create_df(spark, rows, ROW_SCHEMA)
    changes = create_df(spark, changes, change_schema)
    result = row_multiset(apply_changes(target_df, changes, rules))
    for fits_one_task in (True, False):
        replayed = row_multiset(rows)
        for *row, change_type in row_changes(
            target_df, changes, rules, (), fits_one_task
        ).collect():
            replayed[tuple(row)] += (
                1 if change_type in ("insert", "update_postimage") else -1
            )
        assert replayed == result
    return result


@pytest.mark.parametrize(
    "op, change_type, expected",
    [
        ("I", "insert", [("present", 1), ("absent", 2), (None, 1), (None, 2)]),
        (
            "U",
            "update_postimage",
            [("present", 2), ("absent", 2), (None, 1), (None, 2)],
        ),
        ("D", "delete", [(None, 1)]),
        ("u", "update_preimage", [("present", 1), (None, 1)]),
        (None, None, [("present", 1), (None, 1)]),
    ],
)
def test_each_op_handles_matched_unmatched_and_null_keys(
    spark, op, change_type, expected
):
    rows = [("present", 1), (None, 1)]
    changes = [(key, 2, op, change_type) for key in ("present", "absent", None)]
    schema = f"{CHANGE_SCHEMA}, _change_type STRING"

    assert merge_and_verify(
        spark, rows, changes, change_file_rules("K"), schema
    ) == row_multiset(expected)
    assert merge_and_verify(
        spark, rows, changes, feed_rules("K"), schema
    ) == row_multiset(expected)


def test_change_applies_to_all_rows_with_duplicate_key(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), ("b", 1)]
    changes = [("a", 9, "U"), ("b", None, "D")]

    assert merge_and_verify(
        spark, rows, changes, change_file_rules("k")
    ) == row_multiset([("a", 9), ("a", 9)])


def test_upsert_leaves_one_row_per_changed_key(spark):
    rows = [("a", 1), ("a", 2), ("b", 1)]
    changes = [("a", 9, "I"), ("c", 3, "U")]

    assert merge_and_verify(spark, rows, changes, upsert_rules("k")) == row_multiset(
        [("a", 9), ("b", 1), ("c", 3)]
    )


def test_guard_preserves_only_strictly_newer_target_rows(spark):
    rows = [(key, value) for key in "ab" for value in (None, 4, 5, 6)] + [("c", 6)]
    changes = [("a", 5, "U"), ("b", 5, "D"), ("c", None, "D")]

    result = merge_and_verify(
        spark, rows, changes, change_file_rules("k", guard_by="v")
    )

    assert result == row_multiset([("a", 5)] * 3 + [("a", 6), ("b", 6)])


def test_noop_update_is_emitted_unless_watched_columns_are_set(spark):
    target_df = create_df(
        spark, [("same", 1), ("null", None), ("filled", None)], ROW_SCHEMA
    )
    changes_df = create_df(
        spark,
        [("same", 1, "U"), ("null", None, "U"), ("filled", 1, "U")],
        CHANGE_SCHEMA,
    )

    assert row_changes(target_df, changes_df, change_file_rules("k")).count() == 6
    assert row_multiset(
        row_changes(target_df, changes_df, change_file_rules("k", watched=["v"]))
    ) == row_multiset(
        [("filled", None, "update_preimage"), ("filled", 1, "update_postimage")]
    )


def test_composite_key_containing_null_never_matches(spark):
    rows = [("a", 1), ("a", None)]
    changes = [("a", 1, "D"), ("a", None, "D")]

    assert merge_and_verify(
        spark, rows, changes, change_file_rules(["k", "v"])
    ) == row_multiset([("a", None)])


def test_additive_merge_sums_values_and_drops_zero_totals(spark):
    rows = [("a", 1), (None, 2)]
    changes = [("a", -1), (None, 3), ("b", 0), ("c", 4)]

    result = merge_and_verify(
        spark, rows, changes, additive_rules("k", ["v"]), ROW_SCHEMA
    )

    assert result == row_multiset([(None, 5), ("c", 4)])


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_last_write_wins_is_independent_of_batch_order(spark, order):
    batches = [[("a", 1, "I"), ("b", 1, "D")], [("a", 2, "D"), ("b", 2, "I")]]
    target_df = create_df(spark, [], CHANGE_SCHEMA)
    for batch_index in order:
        changes_df = create_df(spark, batches[batch_index], CHANGE_SCHEMA)
        target_df = apply_changes(
            target_df, changes_df, last_write_wins_rules("k", ["v"])
        )

    assert row_multiset(target_df) == row_multiset(batches[1])


def test_latest_per_key_ranks_nulls_last_and_breaks_ties_by_op_then_value(spark):
    latest = [("nulls", -9, "I", "a"), ("ops", 1, "D", "a"), (None, 1, "U", "😀")]
    superseded = [("nulls", None, "D", "z"), ("ops", 1, "U", "z"), (None, 1, "U", "ａ")]
    latest += [("hidden", 2, None, "a")]
    superseded += [("hidden", 1, "U", "a"), ("ops", 1, "X", "z"), (None, 1, "U", None)]
    df = create_df(spark, latest + superseded, f"{CHANGE_SCHEMA}, `odd name.` STRING")

    assert row_multiset(
        latest_per_key(df, "K", ["V", op_precedence()])
    ) == row_multiset(latest)
    assert ("hidden", 1, "U", "a") in row_multiset(earliest_per_key(df, "k", ["v"]))


def reference_merge(rows: list[tuple], change_log: list[tuple]) -> list[tuple]:
    for batch_no in sorted({change[1] for change in change_log}):
        ranked = sorted(
            change_log,
            key=lambda change: (change[3] is not None, change[3] or 0, change[0]),
        )
        latest_by_key = {
            key: (value, op) for _, batch, key, value, op in ranked if batch == batch_no
        }
        for key, (value, op) in latest_by_key.items():
            matched = [row for row in rows if key is not None and row[0] == key]
            if matched and op in ("U", "D"):
                rows = [row for row in rows if row not in matched]
                rows += [(key, value)] * (len(matched) if op == "U" else 0)
            elif not matched and op in ("I", "U"):
                rows = [*rows, (key, value)]
    return rows


keys = st.sampled_from([None, *"abcde"])
values = st.sampled_from([None, 1, 2, 3])
change = st.tuples(st.integers(1, 6), keys, values, st.sampled_from([*"IUDX", None]))


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(keys, values), max_size=8),
    st.lists(change, min_size=20, max_size=40),
)
def test_replay_and_compacted_log_match_sequential_batch_merges(spark, rows, changes):
    log_rows = [(seq, *change) for seq, change in enumerate(changes)]
    change_log = ChangeLog(create_df(spark, log_rows, CHANGE_LOG_SCHEMA), "k", "v")
    expected = row_multiset(reference_merge(rows, log_rows))

    assert (
        row_multiset(change_log.replay(create_df(spark, rows, ROW_SCHEMA))) == expected
    )
    assert (
        row_multiset(reference_merge(rows, change_log.compacted().collect()))
        == expected
    )

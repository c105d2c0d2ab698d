"""Test bronze ingestion end to end, from landing files to the stored table."""

import os
from dataclasses import replace

import pytest

from tests.shop import SCHEMA, SNAPSHOT
from tests.support import row_multiset, write_lines
from tidelake import BronzeMode
from tidelake.errors import DefinitionError, MissingCheckpointError
from tidelake.plans.drills import InjectedFailure, FailurePoint, stopping
from tidelake.tables.maintenance import restore


def rows(shop):
    return row_multiset(shop.bronze.read().drop("op"))


def test_loads_snapshot_once_and_skips_commit_without_cdc_files(shop):
    shop.bronze_task.run(shop.lake)
    write_lines(
        f"{shop.lake.snapshot_folder('itens')}/later.csv", "Code;Edition", "z;1"
    )
    shop.bronze_task.run(shop.lake)

    assert shop.bronze.version == 0 and shop.bronze.read().columns == SCHEMA.names
    assert row_multiset(shop.bronze.read()) == row_multiset(
        [(*row, None) for row in SNAPSHOT]
    )


def test_pending_files_form_one_batch_where_reinsert_supersedes_delete(shop):
    shop.send("a,2,D")
    shop.commit("Code,Edition,OP", "a,3,I")

    assert rows(shop) == row_multiset(SNAPSHOT) and shop.bronze.version == 1


def test_reinsert_in_later_batch_applies_new_values(shop):
    shop.commit("a,2,D")
    shop.commit("a,3,I")

    assert row_multiset(shop.bronze.read().filter("code = 'a'")) == row_multiset(
        [("a", 3, "I")]
    )


@pytest.mark.parametrize(
    "mode, expected",
    [
        (BronzeMode.STANDARD, [("a", 0), ("b", 1), (None, 1), (None, 2)]),
        (BronzeMode.GUARDED, [("a", 1), ("b", 1), (None, 1), (None, 2)]),
        (BronzeMode.UPSERT, [("a", 0), ("b", 2), ("c", 2), (None, 1)]),
    ],
)
def test_mode_controls_handling_of_stale_duplicate_and_invalid_changes(
    shop, mode, expected
):
    shop.send("a,0,U", "b,2,I", "c,2,I", "c,3,X", ",2,I")

    replace(shop.bronze_task, mode=mode.value).run(shop.lake)

    assert rows(shop) == row_multiset(expected)


def test_rejects_unknown_mode(shop):
    with pytest.raises(DefinitionError, match="standard, guarded, upsert"):
        replace(shop.bronze_task, mode="fast")


def test_cdc_sequence_column_breaks_ties(shop):
    shop.send("a,2,D,10", "a,2,U,11")

    replace(shop.bronze_task, sequence="position").run(shop.lake)

    assert ("a", 2) in rows(shop)


@pytest.mark.parametrize("point", FailurePoint)
def test_failed_batch_raises_and_is_applied_exactly_once_after_restart(shop, point):
    shop.send(",2,I", "a,2,U")

    with stopping(shop.bronze, point), pytest.raises(InjectedFailure):
        shop.bronze_task.run(shop.lake)
    assert (rows(shop) == row_multiset(SNAPSHOT)) == (
        point is FailurePoint.BEFORE_COMMIT
    )
    shop.commit("b,2,D")

    assert rows(shop) == row_multiset([("a", 2), (None, 1), (None, 2)])
    assert [commit.operation for commit in shop.bronze.history()] == [
        "load",
        "merge",
        "merge",
    ]
    assert shop.bronze.changes(after=0).count() == 4


def test_reprocesses_files_after_drop_but_not_after_restore(shop):
    shop.commit("c,2,I")

    restore(shop.bronze, 0, "code")
    shop.bronze_task.run(shop.lake)
    assert rows(shop) == row_multiset(SNAPSHOT)

    shop.bronze.drop()
    shop.bronze_task.run(shop.lake)
    assert rows(shop) == row_multiset([*SNAPSHOT, ("c", 2)])


def test_missing_checkpoint_raises_unless_replay_is_enabled(shop, monkeypatch):
    shop.commit(",2,I")
    before = row_multiset(shop.bronze.read())
    shop.lose_progress(monkeypatch)

    with pytest.raises(MissingCheckpointError):
        shop.bronze_task.run(shop.lake)
    assert row_multiset(shop.bronze.read()) == before

    replace(shop.bronze_task, replay=True).run(shop.lake)
    shop.commit("c,3,I")
    assert row_multiset(shop.bronze.read()) == before + row_multiset(
        [(None, 2, "I"), ("c", 3, "I")]
    )


def test_ingests_file_with_old_modification_time(shop):
    shop.commit("c,2,I")
    os.utime(shop.send("d,2,I"), (1e9, 1e9))

    shop.bronze_task.run(shop.lake)

    assert ("d", 2) in rows(shop)


def test_schema_evolution_adds_column_from_schema_file(shop):
    shop.commit(",2,I")
    evolved_schema = SCHEMA[:2].add("Colour", "string").add(SCHEMA["OP"])
    write_lines(shop.definitions / "bronze/itens.json", evolved_schema.json())

    shop.commit("a,2,red,U")

    expected = [("a", 2, "red"), ("b", 1, None), (None, 1, None), (None, 2, None)]
    assert rows(shop) == row_multiset(expected)


def test_partitions_by_computed_column(shop):
    task = replace(
        shop.bronze_task, computed={"decade": "edition DIV 10"}, folder_by="decade"
    )
    for line in ("c,25,I", "c,31,U"):
        shop.send(line)
        task.run(shop.lake)

    assert rows(shop) == row_multiset([*((*row, 0) for row in SNAPSHOT), ("c", 31, 3)])
    assert shop.bronze.commit_at(0).base[0] in shop.bronze.head().base


def test_json_format_resolves_columns_by_name(shop):
    shop.lake.snapshots = "{root}/json/{table}"
    write_lines(
        f"{shop.lake.snapshot_folder('itens')}/all.json", '{"Edition": 1, "Code": "a"}'
    )
    shop.send('{"OP": "U", "Edition": 2, "Code": "a"}')

    replace(shop.bronze_task, file_format="json").run(shop.lake)

    assert rows(shop) == row_multiset([("a", 2)])

"""Tests for syncing a silver table from a bronze table in each ``SilverMode``."""

from dataclasses import replace

import pytest

from tests.shop import SNAPSHOT
from tests.support import row_multiset, write_lines
from tidelake import SilverMode
from tidelake.errors import DefinitionError, KeyCollisionError, VersionUnavailableError
from tidelake.plans.drills import FailurePoint, stopping
from tidelake.tables.maintenance import expire_versions, restore

MERGE_MODES = [SilverMode.MERGE, SilverMode.MERGE_EACH]


def run(shop, mode=SilverMode.MERGE, skip_opening=True, **overrides):
    replace(shop.silver_task, mode=mode, skip_opening=skip_opening, **overrides).run(
        shop.lake
    )
    return row_multiset(shop.silver.read())


def read_bronze_rows(shop):
    return row_multiset(shop.bronze.read().drop("op"))


def write_silver_query(shop, sql: str) -> None:
    write_lines(shop.definitions / "silver/items.sql", sql)


def test_initial_snapshot_of_new_stream_duplicates_null_key_row(shop):
    shop.bronze_task.run(shop.lake)

    assert run(shop, skip_opening=False) == row_multiset([*SNAPSHOT, (None, 1)])
    assert shop.silver.read().columns == ["Id", "edition"]


@pytest.mark.parametrize("mode", SilverMode)
def test_silver_syncs_after_merge_compaction_and_restore(shop, mode):
    shop.commit("c,2,I")
    assert run(shop, mode) == read_bronze_rows(shop)

    shop.commit("a,3,U", "b,3,D", ",3,I", "d,3,U")
    shop.bronze.compact()
    assert run(shop, mode) == read_bronze_rows(shop)

    restore(shop.bronze, 0, "code")
    # Null keys never match, so a merge cannot delete a row with a null key.
    assert run(shop, mode) == row_multiset(
        SNAPSHOT + ([(None, 3)] if mode in MERGE_MODES else [])
    )

    version = shop.silver.version
    run(shop, mode)
    assert shop.silver.version == version


@pytest.mark.parametrize("mode", SilverMode)
def test_only_single_merge_mode_misses_reinsert_in_backlog(shop, mode):
    shop.bronze_task.run(shop.lake)
    run(shop, mode)
    shop.commit("a,2,D")
    shop.commit("a,3,I")

    assert run(shop, mode) == (
        row_multiset(SNAPSHOT) if mode == SilverMode.MERGE else read_bronze_rows(shop)
    )
    assert shop.silver.version == (1 if mode == SilverMode.MERGE else 2)


@pytest.mark.parametrize("mode", [SilverMode.MERGE, SilverMode.MIRROR])
@pytest.mark.parametrize("point", FailurePoint)
def test_applies_only_committed_changes_exactly_once(shop, mode, point):
    shop.send(",2,I")
    with stopping(shop.bronze, FailurePoint.BEFORE_COMMIT):
        shop.bronze_task.run(shop.lake)
    assert run(shop, mode) == row_multiset(SNAPSHOT)

    shop.bronze_task.run(shop.lake)
    with stopping(shop.silver, point):
        run(shop, mode)

    assert (
        run(shop, mode) == row_multiset([*SNAPSHOT, (None, 2)])
        and shop.silver.version == 1
    )


@pytest.mark.parametrize("mode", MERGE_MODES)
def test_stream_only_inserts_missing_keys_after_checkpoint_loss(
    shop, monkeypatch, mode
):
    shop.bronze_task.run(shop.lake)
    rows_before = run(shop, mode, skip_opening=False)
    shop.commit("a,2,U", "b,2,D", "c,2,I")
    shop.lose_progress(monkeypatch)

    assert (
        run(shop, mode)
        == run(shop, mode)
        == rows_before + row_multiset([("c", 2), (None, 1)])
    )


def test_mirror_does_not_require_checkpoint(shop, monkeypatch):
    shop.commit("c,2,I")
    run(shop, SilverMode.MIRROR)
    shop.commit("a,2,U", "b,2,D")
    shop.lose_progress(monkeypatch)

    assert run(shop, SilverMode.MIRROR) == read_bronze_rows(shop)


def test_dropped_table_is_rebuilt_with_new_query(shop):
    shop.commit("a,2,D")
    run(shop)
    shop.commit("a,3,I")
    shop.silver.drop()
    write_silver_query(
        shop, "SELECT code AS id, 'new' AS mark, edition * 10 AS tenfold FROM itens"
    )

    run(shop)
    shop.commit("b,4,U")

    assert run(shop) == row_multiset(
        [("a", "new", 30), ("b", "new", 40), (None, "new", 10)]
    )


def test_merge_on_transformed_keys_fails_only_on_collision(shop):
    write_silver_query(shop, "SELECT upper(code) AS id, edition FROM itens")
    shop.bronze_task.run(shop.lake)
    run(shop)
    shop.commit("a,2,U")
    rows_before = run(shop)
    assert ("A", 2) in rows_before
    shop.commit("a,3,U", "A,3,I", "b,3,D")

    with pytest.raises(
        KeyCollisionError, match="first_bronze_key='A', last_bronze_key='a'"
    ):
        run(shop)
    assert row_multiset(shop.silver.read()) == rows_before


def test_merge_supports_composite_keys(shop):
    keys = {"bronze_key": ["code", "edition"], "key": ["id", "edition"]}
    shop.bronze_task = replace(shop.bronze_task, key=keys["bronze_key"])
    shop.bronze_task.run(shop.lake)
    run(shop, **keys)
    shop.commit("a,2,U", "b,1,D")

    assert run(shop, **keys) == row_multiset([("a", 1), ("a", 2), (None, 1)])


@pytest.mark.parametrize("mode", MERGE_MODES)
def test_merge_deletes_rows_that_no_longer_match_filter(shop, mode):
    write_silver_query(shop, "SELECT code AS id, edition FROM itens WHERE edition > 0")
    shop.commit("c,-1,I", "d,1,I")
    run(shop, mode)
    shop.commit("a,-5,U", "b,-5,U", "c,2,U", "d,-5,U")
    shop.commit("b,-5,D", "d,3,U")

    assert run(shop, mode) == row_multiset([("c", 2), ("d", 3), (None, 1)])


@pytest.mark.parametrize("mode", SilverMode)
def test_rejects_non_row_wise_query_before_writing(shop, mode):
    write_silver_query(shop, "SELECT code AS id, count(*) OVER () AS n FROM itens")
    shop.bronze_task.run(shop.lake)

    with pytest.raises(DefinitionError, match="row-wise"):
        run(shop, mode)
    assert not shop.silver.files.exists(shop.silver.root)


def test_mirror_inserts_and_deletes_rows_based_on_filter(shop):
    write_silver_query(shop, "SELECT i.code AS id FROM itens AS i WHERE i.edition = 1")
    shop.commit("a,2,U")
    assert run(shop, SilverMode.MIRROR) == row_multiset([("b",), (None,)])

    shop.commit("a,1,U", "b,2,U")

    assert run(shop, SilverMode.MIRROR) == row_multiset([("a",), (None,)])
    with pytest.raises(DefinitionError, match="mirrors another table"):
        restore(shop.silver, 0, "id")


@pytest.mark.parametrize("mode", SilverMode)
@pytest.mark.parametrize("loss", ["expiry", "reload"])
def test_merge_fails_and_mirror_reloads_when_versions_are_unavailable(shop, mode, loss):
    shop.bronze_task.run(shop.lake)
    run(shop, mode)
    shop.commit("a,2,U")
    if loss == "expiry":
        shop.bronze.compact()
        expire_versions(shop.bronze)
    else:
        shop.bronze.drop()
        shop.bronze_task.run(shop.lake)

    if mode in MERGE_MODES:
        with pytest.raises(VersionUnavailableError):
            run(shop, mode)
    assert run(shop, SilverMode.MIRROR) == read_bronze_rows(shop)

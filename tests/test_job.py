"""Test jobs end to end through the Python API and the CLI."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import row_multiset, write_lines
from tidelake import Job, cli
from tidelake.errors import DefinitionError
from tidelake.plans.drills import InjectedFailure, FailurePoint, stopping

BRONZE_CONFIG = {"table": "itens", "key": "code", "order_by": "edition"}
STORES_CONFIG = {"table": "stores", "bronze_key": "code", "key": "id"}


@pytest.fixture
def command(shop, capsys):
    """Provide a CLI runner for the shop lakehouse that returns the exit code and captured output."""

    def run_cli(*args: str, spark=shop.lake.spark) -> tuple[int, str]:
        path_args = ["--root", shop.lake.root, "--definitions", str(shop.definitions)]
        return cli.main([*path_args, *args], spark), "".join(capsys.readouterr())

    return run_cli


def test_failed_task_skips_only_downstream_tasks_and_can_be_retried(shop):
    shop.send("c,2,I")
    shop.send("d,2,I", table="lojas")

    with stopping(shop.bronze, FailurePoint.BEFORE_COMMIT):
        results = shop.job.run(shop.lake)

    assert {result.task.name: result.status for result in results} == {
        "bronze_itens": "failed",
        "silver_items": "skipped",
        "bronze_lojas": "succeeded",
        "silver_stores": "succeeded",
    }
    assert isinstance(results[0].error, InjectedFailure)
    assert list(shop.lake.tables()) == ["bronze_itens", "bronze_lojas", "silver_stores"]

    shop.job.run_or_raise(shop.lake)
    new_rows_sql = "SELECT id FROM silver_items WHERE edition = 2"
    assert row_multiset(shop.lake.sql(new_rows_sql)) == row_multiset([("c",)])


@pytest.mark.parametrize(
    "chains, complaint",
    [
        ([{"bronze": {"table": "itens"}}], "not a job definition"),
        (
            [{"bronze": BRONZE_CONFIG}, {"bronze": BRONZE_CONFIG}],
            "two tasks for one table",
        ),
        ([{"bronze": BRONZE_CONFIG, "silver": [STORES_CONFIG]}], "does not read itens"),
        (
            [
                {
                    "bronze": BRONZE_CONFIG,
                    "silver": [{**STORES_CONFIG, "table": "other"}],
                }
            ],
            "has no silver/other.sql",
        ),
    ],
)
def test_rejects_invalid_job_definition_at_load_time(shop, chains, complaint):
    write_lines(shop.definitions / "job.json", json.dumps({"chains": chains}))

    with pytest.raises(DefinitionError, match=complaint):
        Job.from_definitions(shop.lake.definitions)


def test_cli_rolls_back_bad_batch(shop, command):
    shop.send("a,2,D", "b,2,D")
    exit_code, output = command("run")
    assert exit_code == 0 and output.count("succeeded") == 4
    assert "merge" in command("history", "bronze_itens")[1]

    for command_line in (
        "restore bronze_itens 0",
        "run --task silver_items",
        "compact bronze_itens",
    ):
        assert command(*command_line.split())[0] == 0

    assert (
        "|a,b|"
        in command("sql", "SELECT min(id) || ',' || max(id) AS ids FROM silver_items")[
            1
        ]
    )
    reclaimable_dirs = command("expire", "bronze_itens", "--keep", "1")[1].split()
    assert len(reclaimable_dirs) == 3 and all(
        Path(path).is_dir() for path in reclaimable_dirs
    )
    assert command("drop", "silver_items")[0] == 0 and not shop.silver.exists()


def test_cli_returns_nonzero_exit_code_on_failure(command):
    exit_code, output = command("--snapshots", "{root}/nowhere/{table}", "run")
    assert (
        exit_code == 1
        and "PATH_NOT_FOUND" in output
        and "silver_items\tskipped" in output
    )

    exit_code, output = command("history", "itens")
    assert exit_code == 1 and "only bronze_itens" in output


def test_cli_follow_ingests_new_files_until_any_stream_terminates(shop, command):
    session = shop.lake.spark.newSession()

    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not follow_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        follow_future = pool.submit(
            command, "follow", "--every", "200 milliseconds", spark=session
        )
        try:
            wait_for(lambda: len(session.streams.active) == 4)
            shop.send("c,2,I")
            wait_for(lambda: ("c", 2) in row_multiset(shop.silver.read()))
        finally:
            for stream in session.streams.active[:1]:
                stream.stop()

    assert follow_future.result()[0] == 0 and not session.streams.active

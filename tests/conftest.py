import os

import pytest

from tests import odd_extracts
from tests.shop import ShopFixture
from tidelake import Table, build_session
from tidelake.tables import commits
from tidelake.tables import table as table_module


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the shared, edge-case and empty extracts, keyed by name."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_extracts.write(edge_case_dir, n_rows=400)
    odd_extracts.write(empty_dir, n_rows=0)
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "large": f"{data_dir}/sf0.1",
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def large_tables(monkeypatch) -> None:
    """Lower the size thresholds so that tiny tables exercise the large-table code paths."""
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(commits, "MAX_BROADCAST_REMOVALS", 10)


@pytest.fixture
def shop(spark, tmp_path) -> ShopFixture:
    return ShopFixture(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

"""Check that each built-in query with a SQL equivalent returns the same rows as its reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests import odd_extracts
from tests.support import assert_matches_sql
from tidelake import queries
from tidelake.queries import merges
from tidelake.session import run_in_parallel

QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
]
QUERIES_WITH_SQL = {
    name: (query, vars(module)[f"{name.upper()}_SQL"])
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if f"{name.upper()}_SQL" in vars(module)
}
DATASET_NAMES = ["small", "odd", "empty"]
TABLE_WRITING_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name.startswith(("merge_", "stream_", "table_"))
] + [
    "bronze_restore_version",
    "customer_history",
    "gold_sales_report",
    "silver_customers_ingest",
    "silver_repair_drift",
    "silver_sql_by_name",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, extracts):
    """Run the selected comparisons concurrently, since each mostly waits on one small Spark job."""

    def check_query(name: str, dataset_name: str) -> None:
        query, reference_sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, extracts[dataset_name]), extracts[dataset_name], reference_sql
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_returns_the_rows_of_its_statement
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASET_NAMES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_returns_the_rows_of_its_statement(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "silver_rebuild_after_drop",
        "silver_resume_without_progress",
        "silver_repair_drift",
        "ingestion_run_failed_task",
    ],
)
def test_recovery_with_a_single_commit_and_a_single_batch(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(odd_extracts, "VERSIONS", [0])
    monkeypatch.setattr(odd_extracts, "BATCHES", [1])
    odd_extracts.write(tmp_path, n_rows=100)
    query, reference_sql = QUERIES_WITH_SQL[name]

    assert_matches_sql(query(spark, str(tmp_path)), str(tmp_path), reference_sql)


def assert_queries_match_sql(spark, data_dir: str, query_names: list[str]) -> None:
    def check_query(name: str) -> None:
        query, reference_sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)

    run_in_parallel(spark, check_query, query_names)


def test_large_table_plans_match_reference_sql(spark, extracts, large_tables):
    assert_queries_match_sql(spark, extracts["odd"], TABLE_WRITING_QUERIES)


@pytest.mark.parametrize(
    "batches", [[4, 5], []], ids=["late batches only", "no changes"]
)
def test_non_empty_snapshot_with_missing_initial_batches(
    spark, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr(odd_extracts, "BATCHES", batches or [1])
    odd_extracts.write(tmp_path, n_rows=100)
    for path in [] if batches else tmp_path.glob("*_cdc.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), path)

    query_names = [
        "merge_with_added_column",
        "table_compaction_and_retention",
        "bronze_restore_version",
    ]
    assert_queries_match_sql(
        spark, str(tmp_path), [*query_names, "change_feed_subscription"]
    )


@pytest.mark.parametrize("data", DATASET_NAMES)
def test_change_feed_matches_sql_and_has_one_increasing_timestamp_per_version(
    spark, extracts, data
):
    change_feed_df = merges.bronze_change_feed(spark, extracts[data])

    reference_sql = merges.BRONZE_CHANGE_FEED_WITHOUT_TIMES_SQL
    assert_matches_sql(
        change_feed_df.drop("_commit_timestamp"), extracts[data], reference_sql
    )
    commits = sorted(
        change_feed_df.select("_commit_version", "_commit_timestamp")
        .distinct()
        .collect()
    )
    for earlier, later in zip(commits, commits[1:]):
        assert earlier[0] < later[0] and earlier[1] < later[1]

"""Tests for cluster-scale behavior: join skew, bounded broadcasts and safe task retries."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, spark_partition_id

from tests.support import (
    row_multiset,
    count_broadcast_rows,
    get_executed_plan,
    create_df,
    count_shuffle_rows,
)
from tidelake.errors import IncompleteErasureError
from tidelake.models import recommendations
from tidelake.operators.components import connected_components, build_edges_by_key
from tidelake.operators.joins import lookup_join
from tidelake.operators.latest import latest_per_key
from tidelake.operators.merge import apply_changes, change_file_rules, row_changes
from tidelake.operators.multiset import expand_copies
from tidelake.operators.running import as_of_join, running_sum, with_running_aggregates
from tidelake.plans.erasure import verify_erased
from tidelake.queries import audits, feeds, privacy
from tidelake.session import (
    Scratch,
    checkpoint_to_parquet,
    checkpoints_released,
    get_shared_root,
)
from tidelake.tables import commits
from tidelake.tables import table as table_module
from tidelake.tables.catalog import publish_folder
from tidelake.tables.maintenance import expire_versions


@pytest.fixture
def cluster(settings):
    """Lower Spark's size thresholds so a few thousand rows get terabyte-scale query plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 > 0 THEN string(id % 997) END"
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(
        f"{key_expr} AS k", "id", "xxhash64(id) % 1000 AS v"
    )


def test_latest_per_key_partially_aggregates_before_single_shuffle(skewed):
    plan = get_executed_plan(latest_per_key(skewed, "k", ["id"]))

    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )


@pytest.mark.parametrize("merge", [apply_changes, row_changes])
def test_merge_uses_skew_join_for_hot_key(cluster, skewed, merge):
    changes = latest_per_key(skewed.withColumn("op", lit("U")), "k", ["id"])

    assert "skew=true" in get_executed_plan(
        merge(skewed, changes, change_file_rules("k"))
    )


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(cluster, skewed):
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed, skewed.groupBy("k").count(), "k")
    )


@pytest.fixture
def random_keys(spark):
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "md5(string(id)) AS k", "id", "0 AS v"
    )


@pytest.mark.parametrize("large_from", [0, table_module.LARGE_TABLE_BYTES])
def test_read_by_keys_returns_exact_matches_at_any_table_size(
    spark, skewed, table, monkeypatch, large_from
):
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", large_from)
    table.load(skewed)

    df = table.read(
        near=create_df(spark, [("1",), ("1",), ("absent",), (None,)], "k STRING")
    )

    assert row_multiset(df) == row_multiset(skewed.filter("k = '1' OR k IS NULL"))


@pytest.mark.parametrize("n_keys", [200, 2000])
def test_shuffle_scales_with_batch_size_not_table_size(
    cluster, large_tables, random_keys, table, n_keys
):
    table.load(random_keys)
    batch = random_keys.filter(col("id") % (40_000 // n_keys) == 0)

    df = table.read(near=batch.select("k"))

    assert (
        row_multiset(df) == row_multiset(batch)
        and n_keys < count_shuffle_rows(df) < 4.2 * n_keys
    )


@pytest.mark.parametrize("limit, most_shuffled", [(400, 0), (399, 2000)])
def test_full_read_shuffle_is_zero_within_broadcast_limit_and_bounded_above_it(
    cluster, large_tables, random_keys, table, monkeypatch, limit, most_shuffled
):
    monkeypatch.setattr(commits, "MAX_BROADCAST_REMOVALS", limit)
    table.load(random_keys)
    deletes = random_keys.filter("id % 100 = 0").withColumn("op", lit("D"))

    assert table.merge(deletes, change_file_rules("k")).n_removals == 400
    assert row_multiset(table.read()) == row_multiset(
        random_keys.filter("id % 100 > 0")
    )
    assert count_shuffle_rows(table.read()) <= most_shuffled
    assert count_shuffle_rows(table.read(near=deletes.select("k"))) < 2500


def test_incremental_compaction_keeps_reads_free_of_shuffles_and_planning_jobs(
    spark, cluster, large_tables, random_keys, table, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_BROADCAST_REMOVALS", 12_000)
    first_commit = previous_commit = table.load(random_keys)
    sc = spark.sparkContext

    for step in range(1, 16):
        updates = random_keys.filter(f"id % 40 = {step} OR id = 0").withColumn(
            "v", lit(step)
        )
        commit = table.merge(updates.withColumn("op", lit("U")), change_file_rules("k"))
        rewritten_bytes = commits.total_bytes(
            set(previous_commit.base) - set(commit.base)
        )
        assert commit.has_few_removals and rewritten_bytes < 0.5 * commits.total_bytes(
            previous_commit.base
        )
        previous_commit = commit
    expire_versions(table)
    sc.setJobGroup(table.root, "planning a read")
    df = table.read()

    assert not sc.statusTracker().getJobIdsForGroup(
        table.root
    ) and not count_shuffle_rows(df)
    assert not set(first_commit.base) & set(previous_commit.base)
    latest_value_expr = (
        "CASE WHEN id = 0 THEN 15 WHEN id % 40 < 16 THEN id % 40 ELSE 0 END"
    )
    assert row_multiset(df) == row_multiset(
        random_keys.withColumn("v", expr(latest_value_expr))
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of every DataFrame written to a table during a test."""
    plans = []
    original_write = table_module.Table._write

    def record_plan_and_write(table, df, *args):
        plans.append(get_executed_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(table_module.Table, "_write", record_plan_and_write)
    return plans


def test_incremental_and_full_compaction_do_not_coalesce_joins_into_write_tasks(
    large_tables, random_keys, table, written_plans
):
    first_commit = table.load(random_keys)
    for step in range(2):
        updates = random_keys.filter(f"id % 8 = {step}").withColumn("op", lit("U"))
        merge_commit = table.merge(updates, change_file_rules("k"))

    assert (
        set(first_commit.base) - set(merge_commit.base) and table.compact().n_files == 1
    )
    assert not any("Join" in plan.partition("Coalesce")[2] for plan in written_plans)
    assert row_multiset(table.read()) == row_multiset(random_keys)


def test_merge_broadcasts_only_small_key_filter(
    random_keys, table, monkeypatch, written_plans
):
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", 0)
    table.load(random_keys)
    batch = random_keys.filter("id % 10 = 0").withColumn("op", lit("U"))
    table.merge(batch, change_file_rules("k"))

    df = table.read(near=batch.select("k").hint("merge"))

    assert count_broadcast_rows(df) <= 4000 / 32 and row_multiset(df) == row_multiset(
        batch.drop("op")
    )
    broadcast_joins = [
        line
        for line in "\n".join(written_plans).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("_block" in line for line in broadcast_joins)


def test_read_broadcasts_removed_rows_as_bitmap(spark, random_keys, table, monkeypatch):
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", 0)
    table.load(random_keys)
    for predicate, op in (("id % 2 = 0", "U"), ("id % 3 = 0", "D")):
        table.merge(
            random_keys.filter(predicate).withColumn("op", lit(op)),
            change_file_rules("k"),
        )
    expire_versions(table)

    df = table_module.Table(spark, table.root).read()

    assert row_multiset(df) == row_multiset(random_keys.filter("id % 3 > 0"))
    assert count_broadcast_rows(df) < table.head().n_removals / 30


def test_catalog_read_broadcasts_removed_rows_as_bitmap(
    spark, random_keys, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", 0)
    publish_folder(spark, f"{tmp_path}/masked")
    table = table_module.Table(spark, f"{tmp_path}/masked/accounts")
    table.load(random_keys)
    for predicate, op in (("id % 2 = 0", "U"), ("id % 3 = 0", "D")):
        table.merge(
            random_keys.filter(predicate).withColumn("op", lit(op)),
            change_file_rules("k"),
        )

    df = spark.table("masked.accounts")

    assert row_multiset(df) == row_multiset(
        random_keys.filter("id % 3 > 0")
    ) and not count_shuffle_rows(df)
    assert count_broadcast_rows(df) < table.head().n_removals / 30


def test_hot_key_running_totals_carry_across_range_partitions(cluster, skewed):
    totals = with_running_aggregates(
        skewed, "k", ["id"], {"total": running_sum(col("v"))}
    )

    expected_total = F.sum("v").over(Window.partitionBy("k").orderBy("id"))
    assert row_multiset(totals) == row_multiset(
        skewed.withColumn("total", expected_total)
    )


def test_running_totals_shuffle_each_row_once_without_skew(cluster, skewed):
    totals = with_running_aggregates(
        skewed, "k", ["id"], {"total": running_sum(col("v"))}
    )

    assert count_shuffle_rows(totals) < 1.05 * 30_000 and not totals.inputFiles()
    partition_ids = [
        (row.task,) for row in totals.withColumn("task", spark_partition_id()).collect()
    ]
    assert max(row_multiset(partition_ids).values()) < 3000


@pytest.mark.parametrize(
    "order",
    [
        "timestamp_micros(v)",
        "timestamp_micros(v)::TIMESTAMP_NTZ",
        "IF(v > 900, double('NaN'), nullif(v, 7) / 3)",
        "struct(nullif(v % 5, 0) AS few, unhex(hex(v)) AS bytes)",
    ],
)
def test_running_totals_support_any_sort_key_type(skewed, order):
    df = skewed.selectExpr("nullif(k, 'hot') AS k", "id", "v", f"{order} AS at")

    totals = with_running_aggregates(
        df, "k", ["at", "id"], {"total": running_sum(col("v"))}
    )

    expected_total = F.sum("v").over(Window.partitionBy("k").orderBy("at", "id"))
    assert row_multiset(totals.select("id", "total")) == row_multiset(
        df.select("id", expected_total)
    )


@pytest.mark.parametrize("sampled", ["false", "id < 300", "k = '5'"])
def test_running_totals_do_not_depend_on_sample(skewed, sampled):
    aggregates = {"total": running_sum(col("v"))}

    totals = with_running_aggregates(
        skewed, "k", ["id"], aggregates, like=skewed.filter(sampled)
    )

    expected_total = F.sum("v").over(Window.partitionBy("k").orderBy("id"))
    assert row_multiset(totals) == row_multiset(
        skewed.withColumn("total", expected_total)
    )


def test_as_of_join_carries_state_across_event_only_partitions(cluster, skewed):
    states = skewed.filter("id % 9000 < 40").selectExpr(
        "k", "id AS since", "v AS balance"
    )
    events = skewed.select("k", "id")

    joined = as_of_join(events, states, "k", "id", ["since"]).select(
        "id", "state.balance"
    )

    pairs = events.alias("e").join(
        states.alias("s"), expr("e.k = s.k AND since <= id"), "left"
    )
    assert row_multiset(joined) == row_multiset(
        pairs.groupBy("id").agg(max_by("balance", "since"))
    )


def test_connected_components_handles_long_chain_and_hot_key(spark):
    chain_df = spark.range(1000).selectExpr(
        "id AS shared", "explode(array(id, id + 1)) AS node"
    )
    hot_key_df = spark.range(5000, 15_000).selectExpr("-1L AS shared", "id AS node")
    edges = build_edges_by_key(chain_df.union(hot_key_df), "node", "shared")

    components = connected_components(edges).groupBy("group_id", "group_size").count()

    assert edges.count() == 1000 + 9999
    assert row_multiset(components) == row_multiset(
        [(0, 1001, 1001), (5000, 10_000, 10_000)]
    )


def test_recommendation_ranking_parallelism_scales_with_candidate_count(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 4000, raising=False)
    purchases = spark.range(3000).selectExpr(
        "id % 600 AS buyer", "pmod(hash(id), 50) AS article"
    )

    recommendations_df = recommendations.recommend(purchases, "buyer", "article", 5)

    rows_per_partition = row_multiset(recommendations_df.select(spark_partition_id()))
    assert (
        rows_per_partition.total() == 5 * 600
        and max(rows_per_partition.values()) < 5 * 60
    )


def test_expand_copies_splits_large_counts_across_tasks(spark):
    counts_df = create_df(
        spark, [("many", 1005), ("few", 10), ("none", 0)], "k STRING, _copies BIGINT"
    )

    rows = (
        expand_copies(counts_df, piece=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert row_multiset([row[:1] for row in rows]) == {("many",): 1005, ("few",): 10}
    assert len({row.task for row in rows if row.k == "many"}) > 1


def test_scans_prune_columns_and_push_down_version_filters(spark, extracts, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    data_dir = extracts["small"]

    assert "flemail" not in get_executed_plan(
        audits.stale_change_audit(spark, data_dir)
    )
    assert "idcliente" not in get_executed_plan(feeds.commit_history(spark, data_dir))
    assert "LessThanOrEqual(_commit_version" in get_executed_plan(
        feeds.table_as_of_time(spark, data_dir)
    )


@pytest.mark.parametrize("large_from", [0, table_module.LARGE_TABLE_BYTES])
def test_write_task_retries_do_not_lose_or_duplicate_rows(
    skewed, table, monkeypatch, large_from
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", large_from)
    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    op = expr("IF(v > 0, 'U', 'D')")
    rules = change_file_rules("k")

    table.load(flaky_df)
    table.append(flaky_df)
    table.merge(latest_per_key(flaky_df.withColumn("op", op), "k", ["id"]), rules)

    changes = latest_per_key(skewed.withColumn("op", op), "k", ["id"])
    assert row_multiset(table.read()) == row_multiset(
        apply_changes(skewed.union(skewed), changes, rules)
    )


def test_checkpoints_are_written_to_shared_root(spark):
    files = checkpoint_to_parquet(spark.range(3)).inputFiles()

    assert files and all(
        get_shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_tables_are_deleted_on_release_or_job_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch() as scratch:
        released_df = scratch.table(spark.range(3))
        retained_df = scratch.table(spark.range(3))
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (released_df, retained_df)
        ]
        scratch.release(released_df)
        assert [path.exists() for path in files] == [False, True]
        raise ZeroDivisionError

    assert not files[1].exists()


def test_scoped_checkpoints_are_deleted_on_context_exit(spark):
    with checkpoints_released():
        scoped_df = checkpoint_to_parquet(spark.range(3))
    unscoped_df = checkpoint_to_parquet(spark.range(3))

    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (scoped_df, unscoped_df)
    ]
    assert [path.exists() for path in files] == [False, True]


def test_erasure_leaves_only_cleaned_copies(spark, extracts):
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    paths_before = set(shared_root.iterdir())

    assert privacy.customer_erasure(spark, extracts["small"]).count()

    assert [
        path.name.partition("-")[0]
        for path in set(shared_root.iterdir()) - paths_before
    ] == ["cleaned"]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=sc))


def test_verify_erased_detects_remaining_id_in_large_table(spark, skewed):
    tables = {"clean": skewed.filter("k <> '1'"), "dirty": skewed}

    with pytest.raises(IncompleteErasureError, match=r"\['dirty'\]"):
        verify_erased(tables, {"k": create_df(spark, [("1",)], "k STRING")})

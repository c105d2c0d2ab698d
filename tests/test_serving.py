"""Tests for publishing tables to the catalog and subscribing to their change feeds."""

from datetime import date

import pytest

from tests.shop import SNAPSHOT, ShopFixture
from tests.support import row_multiset, create_df
from tidelake import Lakehouse, Subscription, Table
from tidelake.errors import DefinitionError
from tidelake.plans.drills import FailurePoint, stopping
from tidelake.streaming.runner import drain
from tidelake.tables.catalog import publish_folder
from tidelake.tables.maintenance import expire_versions, restore


def list_table_names(spark, namespace: str) -> set[str]:
    return {
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    }


def test_catalog_table_reflects_only_latest_committed_version(spark, shop):
    def read_from_catalog():
        return row_multiset(spark.sql("SELECT code, edition FROM Bronze.ITENS"))

    shop.lake.publish()
    shop.commit("a,2,U", "b,2,D")
    assert read_from_catalog() == row_multiset([("a", 2), (None, 1)])

    shop.send("c,3,I")
    with stopping(shop.bronze, FailurePoint.BEFORE_COMMIT):
        shop.bronze_task.run(shop.lake)
    assert read_from_catalog() == row_multiset([("a", 2), (None, 1)])
    with stopping(shop.bronze, FailurePoint.AFTER_COMMIT):
        shop.bronze_task.run(shop.lake)
    shop.bronze_task.run(shop.lake)
    assert read_from_catalog() == row_multiset([("a", 2), ("c", 3), (None, 1)])

    restore(Table(spark, shop.bronze.root), 0, "code")
    assert read_from_catalog() == row_multiset(SNAPSHOT)
    shop.bronze.compact()
    expire_versions(shop.bronze)
    assert read_from_catalog() == row_multiset(SNAPSHOT)


def test_each_layer_lists_existing_tables(spark, shop, tmp_path):
    shop.job.run_or_raise(shop.lake)
    shop.lake.publish()
    shop.silver.drop()
    assert list_table_names(spark, "bronze") == {"itens", "lojas"}
    assert list_table_names(spark, "silver") == {"stores"}

    ShopFixture(spark, tmp_path / "other").lake.publish()
    assert not list_table_names(spark, "bronze")


def test_new_session_republishes_tables_without_reload(spark, shop):
    shop.commit("a,2,D")
    spark.sql("DROP NAMESPACE IF EXISTS bronze CASCADE")
    session = spark.newSession()
    version = shop.bronze.version

    Lakehouse(session, shop.lake.root).publish()

    assert (
        session.sql("SELECT * FROM bronze.itens").count() == 2
        and shop.bronze.version == version
    )


def test_catalog_table_supports_schema_evolution_and_partitioning(spark, shop):
    rows = [(date(2025, 1, 1), "a"), (None, "b")]
    table = shop.lake.gold("monthly")
    shop.lake.publish()

    table.load(create_df(spark, rows, "month DATE, k STRING"), folder_by="month")
    assert row_multiset(spark.table("gold.monthly")) == row_multiset(rows)
    table.add_columns(table.head().schema.add("extra", "integer"))
    assert row_multiset(spark.table("gold.monthly")) == row_multiset(
        [(*row, None) for row in rows]
    )


def test_publish_rejects_externally_owned_namespace(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE theirs LOCATION '{tmp_path}/namespace'")

    with pytest.raises(DefinitionError, match="another purpose"):
        publish_folder(spark, f"{tmp_path}/theirs")


def test_subscriber_receives_only_committed_changes_exactly_once(spark, shop, tmp_path):
    def consume_changes():
        changes_df = Subscription(shop.bronze, f"{tmp_path}/subscription").stream()
        projected_df = changes_df.selectExpr(
            "upper(code) AS code", "edition", "_change_type", "_commit_version"
        )
        writer = projected_df.writeStream.option(
            "checkpointLocation", f"{tmp_path}/progress"
        )
        writer.trigger(availableNow=True).start(
            f"{tmp_path}/sink", "parquet"
        ).awaitTermination()
        return row_multiset(spark.read.parquet(f"{tmp_path}/sink"))

    shop.commit("b,2,D")
    initial_snapshot = row_multiset([("A", 1, "insert", 1), (None, 1, "insert", 1)])
    assert consume_changes() == initial_snapshot

    shop.send("a,3,U")
    with stopping(shop.bronze, FailurePoint.BEFORE_COMMIT):
        shop.bronze_task.run(shop.lake)
    assert consume_changes() == initial_snapshot

    shop.bronze_task.run(shop.lake)
    shop.bronze.compact()
    update_rows = row_multiset(
        [("A", 1, "update_preimage", 2), ("A", 3, "update_postimage", 2)]
    )
    assert consume_changes() == consume_changes() == initial_snapshot + update_rows


def test_running_subscriber_receives_new_commits(spark, shop, tmp_path):
    shop.bronze_task.run(shop.lake)
    subscription = Subscription(shop.bronze, f"{tmp_path}/subscription")
    counts = subscription.stream().groupBy("_change_type").count()
    subscriber_query = counts.writeStream.start(
        format="memory", outputMode="complete", queryName="seen"
    )
    refresh_query = subscription.keep_refreshing("100 milliseconds")

    shop.commit("a,2,D")
    for query in (refresh_query, subscriber_query):
        drain(query)
        query.stop()

    assert row_multiset(spark.table("seen")) == row_multiset(
        [("insert", 3), ("delete", 1)]
    )

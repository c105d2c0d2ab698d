"""Tests for running a table's SQL projection on its change feed."""

from datetime import datetime

import pytest

from tests.support import row_multiset, get_executed_plan, create_df
from tidelake.errors import DefinitionError
from tidelake.functions.changes import CHANGE_FEED_METADATA
from tidelake.operators.projection import Projection

TABLES = ["item", "items"]
METADATA = ("delete", 4, datetime(2025, 7, 1))


@pytest.fixture
def feed(spark):
    metadata_schema = (
        "_change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
    )
    rows = [("a", 1, *METADATA), ("a", 1, *METADATA), ("b", None, *METADATA)]
    return create_df(spark, rows, f"code STRING, valid_from INT, {metadata_schema}")


@pytest.mark.parametrize(
    "text, values",
    [
        ("SELECT code AS id FROM items", "aab"),
        ("select\n\tCODE id\nfRoM\n`Bronze`.shop.`ITEMS`;\n", "aab"),
        (
            "-- from item\nSELECT code AS id /* it's from item */ FROM items -- the end",
            "aab",
        ),
        ("SELECT items.code AS id FROM items WHERE items.valid_from = 1", "aa"),
        (
            "SELECT i.code AS id FROM items i WHERE i.valid_from IS NULL OR code = '{x}'",
            "b",
        ),
        ("SELECT right('-- from item {}', 1) AS id FROM items AS i", "}}}"),
        ("SELECT trim(LEADING 'x' FROM 'x' || code) AS id FROM items", "aab"),
    ],
)
def test_parsing_ignores_case_whitespace_and_comments(feed, text, values):
    query = Projection.over_one_of(text, TABLES)

    assert query.source == "items"
    assert query.run_on_feed(feed).columns == ["id", *CHANGE_FEED_METADATA]
    assert row_multiset(query.run_on_feed(feed)) == row_multiset(
        [(value, *METADATA) for value in values]
    )
    assert row_multiset(query.run(feed)) == row_multiset([(value,) for value in values])
    assert "Join" not in get_executed_plan(query.run_on_feed(feed.repartition(2)))


@pytest.mark.parametrize(
    "text",
    [
        """SELECT 'it''s' AS a, "a/*b*/c" AS b, "a--b" AS c, r'\\' AS d, '\\'' AS e FROM items""",
        "SELECT code AS `from item` /* a /* nested */ from item */ FROM items WHERE code <> ';'",
        "SELECT code FROM items WHERE valid_from > 0 ORDER BY code",
        "SELECT code FROM items ORDER BY code",
        "SELECT code FROM items WHERE valid_from > 0 |> EXTEND upper(code) AS loud",
        "WITH dated AS (SELECT * FROM items WHERE valid_from > 0) SELECT upper(code) FROM dated",
        "SELECT twice FROM (SELECT valid_from * 2 AS twice FROM items) WHERE twice IS NULL",
        "SELECT code, 1 / (valid_from - 1) FROM items WHERE valid_from IS DISTINCT FROM 1",
    ],
)
def test_projection_matches_spark_sql(spark, feed, text):
    query = Projection.over_one_of(
        text.replace("FROM items", "FROM bronze.shop.items"), TABLES
    )
    query.require_row_wise(feed)

    expected = spark.sql(text.replace("FROM items", "FROM {items}"), items=feed)
    assert (
        row_multiset(query.run(feed)) == row_multiset(expected)
        and query.run(feed).columns == expected.columns
    )
    assert row_multiset(query.run_on_feed(feed)) == row_multiset(
        [(*row, *METADATA) for row in expected.collect()]
    )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT code, count(*) OVER () FROM items",
        "SELECT code FROM items GROUP BY code",
        "SELECT max(code) FROM items WHERE valid_from > 0",
        "SELECT DISTINCT code FROM items",
        "SELECT code FROM items WHERE valid_from > 0 LIMIT 3",
        "WITH some AS (SELECT * FROM items LIMIT 3) SELECT code FROM some",
        "SELECT code FROM items UNION ALL SELECT 'more'",
    ],
)
def test_rejects_non_row_wise_query(feed, text):
    query = Projection.over_one_of(text, TABLES)

    assert not query.is_plain
    with pytest.raises(DefinitionError, match="row-wise"):
        query.require_row_wise(feed)


def test_select_star_does_not_duplicate_metadata_columns(feed):
    query = Projection.over_one_of("SELECT * FROM items", TABLES)

    assert query.run_on_feed(feed).columns == feed.columns


def test_query_can_join_catalog_table(spark, feed):
    create_df(
        spark, [("a", "apple")], "code STRING, name STRING"
    ).createOrReplaceTempView("names")
    text = "SELECT name FROM items LEFT JOIN names ON items.code = names.code"

    changes_df = Projection.over_one_of(text, TABLES).run_on_feed(feed)

    assert row_multiset(changes_df) == row_multiset(
        [(name, *METADATA) for name in ("apple", "apple", None)]
    )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT 1",
        "SELECT * FROM others",
        "SELECT 1 FROM item UNION SELECT 1 FROM items",
    ],
)
def test_query_requires_exactly_one_known_source_table(text):
    with pytest.raises(DefinitionError):
        Projection.over_one_of(text, TABLES)

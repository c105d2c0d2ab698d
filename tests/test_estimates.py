"""Test approximate aggregations against exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset, select
from tidelake.operators.sketches import approx_distinct_per_step, find_heavy_hitters
from tidelake.queries import estimates, sql


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, extracts) -> str:
    return extracts[request.param]


def assert_close(actual, expected, key: list[str], columns: list[str]) -> None:
    assert row_multiset(actual[key].values.tolist()) == row_multiset(
        expected[key].values.tolist()
    )
    actual, expected = (
        pdf.sort_values(key)[columns].to_numpy() for pdf in (actual, expected)
    )
    assert (abs(actual - expected) <= np.maximum(2, 0.05 * expected)).all()


def test_changed_keys_are_within_five_percent(spark, folder):
    per_batch_sql = """
        SELECT '{table}' AS table_name, batch_no, count(*) AS n_changes,
               count(DISTINCT {key}) AS keys_in_batch,
               (SELECT count(DISTINCT {key}) FROM {table}_cdc WHERE batch_no <= c.batch_no)
                   AS keys_so_far
        FROM {table}_cdc c GROUP BY batch_no"""
    assert_close(
        estimates.approx_changed_keys(spark, folder).toPandas(),
        select(folder, f"FROM {sql.for_each_table(per_batch_sql)}"),
        key=["table_name", "batch_no", "n_changes"],
        columns=["keys_in_batch", "keys_so_far"],
    )


def test_active_customers_are_within_five_percent(spark, folder):
    expected_sql = """
        WITH visits AS (
            SELECT DISTINCT idcliente, dtcriacao::DATE AS day FROM transacoes_full
            WHERE idcliente IS NOT NULL)
        SELECT d.day::VARCHAR AS activity_date,
               count(DISTINCT idcliente) FILTER (v.day = d.day) AS active_1d,
               count(DISTINCT idcliente) FILTER (v.day > d.day - 7) AS active_7d,
               count(DISTINCT idcliente) AS active_28d
        FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 27 AND d.day
        GROUP BY d.day"""
    assert_close(
        estimates.approx_active_customers(spark, folder)
        .toPandas()
        .astype({"activity_date": str}),
        select(folder, expected_sql),
        key=["activity_date"],
        columns=["active_1d", "active_7d", "active_28d"],
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = select(
        folder,
        """SELECT batch_no, trunc(epoch(arrived_at - dtatualizacao)) AS lag
           FROM clientes_cdc WHERE dtatualizacao IS NOT NULL""",
    )
    actual = estimates.approx_arrival_lag(spark, folder).collect()

    expected = [
        (batch_no, pct) for batch_no in set(lags.batch_no) for pct in (50, 90, 99)
    ]
    assert row_multiset([row[:2] for row in actual]) == row_multiset(expected)
    for batch_no, pct, n, estimate in actual:
        batch_lags = lags.lag[lags.batch_no == batch_no]
        ranks = range(
            (batch_lags < estimate).sum() + 1, (batch_lags <= estimate).sum() + 1
        )
        assert n == len(batch_lags)
        assert any(abs(rank - n * pct / 100) <= 0.001 * n + 1 for rank in ranks)


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    counts = select(
        folder, "SELECT idcliente FROM clientes_cdc"
    ).idcliente.value_counts()
    actual = estimates.approx_hot_keys(spark, folder).collect()

    total = counts.sum()
    hot_keys = {row.idcliente for row in actual}
    assert set(counts.index[counts >= 0.01 * total]) <= hot_keys
    assert hot_keys <= set(counts.index[counts >= 0.005 * total])
    for key, estimate, n_total in actual:
        assert n_total == total and abs(estimate - counts[key]) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 99 = 1 THEN 'percent' ELSE string(id) END"
    df = spark.range(990_000).selectExpr(f"{key_expr} AS key")

    actual = {
        row.key: row.n_rows for row in find_heavy_hitters(df, "key", 0.0075).collect()
    }

    assert actual == pytest.approx({"third": 330_000, "percent": 10_000}, abs=990)


def test_duplicates_do_not_change_distinct_count_of_saturated_sketch(spark):
    df = spark.range(400_000).select(
        lit("t").alias("t"), (col("id") % 2).alias("step"), "id"
    )

    baseline = approx_distinct_per_step(df, "t", "step", "id").drop("n_rows").collect()
    result_df = approx_distinct_per_step(
        df.union(df).repartition(5), "t", "step", "id"
    ).drop("n_rows")

    assert row_multiset(result_df) == row_multiset(baseline)
    assert sorted(row.so_far for row in baseline) == pytest.approx(
        [200_000, 400_000], rel=0.05
    )

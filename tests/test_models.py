"""Test the models against simple baselines on held-out outcomes."""

import shutil

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_matches_sql, row_multiset, connect_duckdb, select
from tidelake.queries import behaviour

CUTOFF_LITERAL = f"DATE '{behaviour.CUTOFF}'"
ALL_DATASETS = ["small", "medium", "large", "odd", "empty"]


@pytest.fixture
def without_the_future(extracts, tmp_path) -> str:
    """Return a directory with the medium dataset's line items and pre-cutoff transactions."""
    with connect_duckdb(extracts["medium"]) as connection:
        pre_cutoff = connection.sql(
            f"FROM transacoes_full WHERE dtcriacao < {CUTOFF_LITERAL}"
        )
        pre_cutoff.write_parquet(str(tmp_path / "transacoes_full.parquet"))
    shutil.copy(f"{extracts['medium']}/transacao_produto_full.parquet", tmp_path)
    return str(tmp_path)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        points, behaviour.N_SEGMENTS, replace=False
    )
    for _ in range(200):
        centroids = compute_centroids(
            points, squared_distances(points, centroids).argmin(axis=1)
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_segments_converge_with_cost_close_to_k_means_baseline(spark, extracts, data):
    result_df = behaviour.customer_segments(spark, extracts[data])

    features_sql = """
        SELECT idcliente AS idcustomer,
               max(max(dtcriacao::DATE)) OVER () - max(dtcriacao::DATE) AS recency_days,
               count(*) AS n_transactions, coalesce(sum(abs(qtdepontos::BIGINT)), 0) AS points_moved
        FROM (SELECT DISTINCT * FROM transacoes_full)
        WHERE idcliente IS NOT NULL AND dtcriacao IS NOT NULL GROUP BY idcliente"""
    assert_matches_sql(result_df.drop("segment"), extracts[data], features_sql)
    customers = result_df.toPandas()
    if customers.empty:
        return
    assert customers.segment.between(0, 4).all()
    log_features = np.log1p(
        customers[["recency_days", "n_transactions", "points_moved"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.unique(customers.segment, return_inverse=True)[1]
    distances = squared_distances(points, compute_centroids(points, labels))
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    if len(points) >= 300:
        assert assigned_distances.sum() <= 1.15 * min(
            k_means_cost(points, seed) for seed in range(10)
        )


def test_segments_are_independent_of_partitioning(spark, extracts, settings):
    baseline = row_multiset(behaviour.customer_segments(spark, extracts["medium"]))
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )

    assert (
        row_multiset(behaviour.customer_segments(spark, extracts["medium"])) == baseline
    )


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_churn_scores_match_recency_auc_and_beat_constant_baseline(
    spark, extracts, data
):
    result_df = behaviour.churn_scores(spark, extracts[data])

    outcomes_sql = f"""
        SELECT idcliente AS idcustomer,
               {CUTOFF_LITERAL} - max(dtcriacao::DATE) FILTER (dtcriacao < {CUTOFF_LITERAL}) AS recency_days,
               count(*) FILTER (dtcriacao::DATE - {CUTOFF_LITERAL} BETWEEN 0 AND 59) = 0 AS churned
        FROM transacoes_full WHERE idcliente IS NOT NULL
        GROUP BY idcliente HAVING recency_days IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("churn_probability"), extracts[data], outcomes_sql
    )
    scores = result_df.toPandas()
    churned = scores.churned
    probability = scores.churn_probability
    assert probability.between(0, 1).all()
    if min(churned.sum(), (~churned).sum()) >= 100:
        recency_auc = roc_auc(scores.recency_days, churned)
        assert roc_auc(probability, churned) >= recency_auc - 0.03
        assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


@pytest.mark.parametrize("data", ALL_DATASETS)
def test_recommendations_rank_unpurchased_products_and_meet_best_seller_baseline(
    spark, extracts, data
):
    recs = behaviour.product_recommendations(spark, extracts[data]).toPandas()

    purchases = select(
        extracts[data],
        f"""SELECT DISTINCT idcliente, idproduto, dtcriacao < {CUTOFF_LITERAL} AS known
            FROM transacoes_full JOIN transacao_produto_full USING (idtransacao)
            WHERE idcliente NOTNULL AND idproduto NOTNULL AND dtcriacao NOTNULL""",
    )
    train = purchases[purchases.known]
    holdout = purchases[~purchases.known]
    buyer_counts = train.idproduto.value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    holdout_by_customer = holdout.groupby("idcliente").idproduto.agg(set)
    recs_by_customer = dict(list(recs.sort_values("place").groupby("idcustomer")))
    hits = best_seller_hits = 0
    for customer, purchased in train.groupby("idcliente").idproduto.agg(set).items():
        eligible = [product for product in best_sellers if product not in purchased]
        customer_recs = recs_by_customer.pop(customer, recs.iloc[:0])
        relevant = holdout_by_customer.get(customer, set())
        assert list(customer_recs.place) == [1, 2, 3, 4, 5][: len(eligible)]
        assert customer_recs.idproduct.is_unique and set(
            customer_recs.idproduct
        ) <= set(eligible)
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )
        hits += len(relevant & set(customer_recs.idproduct))
        best_seller_hits += len(relevant & set(eligible[:5]))
    assert not recs_by_customer
    if len(set(holdout.idcliente) & set(train.idcliente)) >= 100:
        assert hits >= best_seller_hits


@pytest.mark.parametrize(
    "query", [behaviour.churn_scores, behaviour.product_recommendations]
)
def test_no_data_leakage_from_rows_on_or_after_cutoff(
    spark, extracts, without_the_future, query
):
    full_df = query(spark, extracts["medium"])
    pre_cutoff_df = query(spark, without_the_future)

    assert row_multiset(full_df.drop("churned")) == row_multiset(
        pre_cutoff_df.drop("churned")
    )

"""Test tiled nearest-neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import create_df
from tidelake.llm import neighbours
from tidelake.llm.neighbours import Quantised, find_nearest_neighbours

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
VECTORS = arrays(
    np.float32, (4, 7), elements=st.floats(-(2.0**100), 2.0**100, width=32)
).filter(lambda vectors: vectors.any(axis=1).all())


def brute_force_neighbours(rows: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in rows:
        scored = [
            (
                -np.cumsum([a * b for a, b in zip(query, candidate, strict=False)])[-1],
                vec_id,
            )
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(expected)


def search(spark, rows: list[tuple], k: int, **options) -> list[tuple]:
    vectors_df = create_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS row", "0 AS column", "0 AS score"
    )
    return sorted(
        map(
            tuple,
            find_nearest_neighbours(vectors_df, vectors_df, k, **options).collect(),
        )
    )


@given(VECTORS, VECTORS)
def test_inner_products_lie_within_quantised_bounds(left, right):
    left = left.astype(float)
    right = right.astype(float)

    lower, upper = Quantised.of(left).product_bounds(Quantised.of(right))

    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()


def test_bounds_prune_nearly_all_candidate_pairs():
    vectors = np.random.default_rng(0).normal(size=(2000, 64))

    lower, upper = Quantised.of(vectors[:50]).product_bounds(Quantised.of(vectors))

    assert (upper >= np.sort(lower)[:, -20, None]).mean() < 0.025


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_full_recall_with_ties_and_widely_varying_norms(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 16)) * 10.0 ** rng.integers(-3, 3, size=(150, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[0] * (1 + rng.normal(size=(17, 16)) * 1e-6)
    rows = list(enumerate(vectors.astype(np.float32).tolist()))

    assert search(spark, rows, 7, block_rows=block_rows) == brute_force_neighbours(
        rows, 7
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0, 0.5]),
        (3, [2.0]),
        (4, [0.0, 0.0, 2.0**127]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        valid_rows[0],
        (2, [-4.0, 9.0]),
    ]

    assert search(
        spark, valid_rows + ignored_rows, 20, block_rows=1
    ) == brute_force_neighbours(valid_rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    assert search(spark, rows, 3) == []

"""Test the quality classifier against a naive convolution, numerical gradients and held-out data.

The low-quality texts are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, create_df
from tidelake.llm.arrays import PADDING, chunk_texts
from tidelake.llm.corpus import sample_labelled_docs
from tidelake.llm.quality import (
    CHUNK_BYTES,
    FILTER_BYTES,
    Network,
    train_quality_model,
    quality_score,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"
TEXTS = ["", "a", "x" * CHUNK_BYTES, "y" * (CHUNK_BYTES + 1), generate_text(1, 70)]
TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[::20] for _ in range(20)),
]


@pytest.fixture
def network() -> Network:
    rng = np.random.default_rng(0)
    return Network(
        *(rng.normal(0, 0.2, param.shape) for param in Network.untrained(rng))
    )


def collect_scores(spark, network: Network, rows: list[tuple]) -> np.ndarray:
    scores_df = documents(spark, rows).select(quality_score(network))
    return np.array([row[0] for row in scores_df.collect()])


def reference_probability(network: Network, data: bytes) -> float:
    chunk_logits = []
    lengths = []
    overlap = FILTER_BYTES - 1
    for start in range(0, max(1, len(data) - overlap), CHUNK_BYTES - overlap):
        chunk = data[start : start + CHUNK_BYTES]
        padded = list(chunk.ljust(CHUNK_BYTES, bytes([PADDING])))
        windows = [padded[i : i + FILTER_BYTES] for i in range(CHUNK_BYTES - overlap)]
        pooled = network.filters[range(FILTER_BYTES), windows].sum(axis=1).max(axis=0)
        hidden = np.maximum(pooled @ network.hidden_weights + network.hidden_bias, 0)
        chunk_logits.append(hidden @ network.vote_weights)
        lengths.append(max(1, len(chunk)))
    return 1 / (
        1 + np.exp(-np.average(chunk_logits, weights=lengths) - network.vote_bias[0])
    )


def test_scores_match_reference_convolution(spark, network):
    expected = [
        reference_probability(network, (text or "").encode()) for text in [*TEXTS, None]
    ]

    assert collect_scores(
        spark, network, list(enumerate([*TEXTS, None]))
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    labels = np.arange(len(TEXTS)) % 2
    texts = pa.array(TEXTS)
    [chunks] = chunk_texts(texts, CHUNK_BYTES, FILTER_BYTES - 1)

    gradient = network.gradient(chunks.values, chunks.owners, labels)

    for name, param in network._asdict().items():
        step = np.random.default_rng(1).normal(0, 1e-9, param.shape)
        loss_plus, loss_minus = (
            -np.log(
                abs(
                    1
                    - labels
                    - network._replace(**{name: perturbed}).probabilities(texts)
                )
            ).mean()
            for perturbed in (param + step, param - step)
        )
        assert (getattr(gradient, name) * step).sum() / (
            loss_plus - loss_minus
        ) == pytest.approx(0.5, 1e-4)


def test_rejects_held_out_low_quality_text_even_after_clean_prefix(spark):
    labels = [(doc_id, int(doc_id % 6 > 2)) for doc_id in range(480)]
    rows = []
    for doc_id, is_clean in labels:
        text = generate_text(doc_id, 40 + doc_id % 90)
        rows.append(
            (doc_id, text if is_clean else TEXT_CORRUPTIONS[doc_id % 6](text.split()))
        )
    network = train_quality_model(
        documents(spark, rows), create_df(spark, labels[:360], LABEL_SCHEMA), steps=250
    )
    corrupted_tail_text = f"{generate_text(1, 2000)} {TEXT_CORRUPTIONS[0](generate_text(2, 20_000).split())}"

    *held_out_scores, corrupted_tail_score = collect_scores(
        spark, network, [*rows[360:], (0, corrupted_tail_text)]
    )

    assert (
        np.mean(
            (np.array(held_out_scores) >= 0.3)
            == [is_clean for _, is_clean in labels[360:]]
        )
        >= 0.97
    )
    assert corrupted_tail_score < 0.3


def test_sample_is_bounded_deterministic_and_limited_to_existing_documents(spark):
    docs = spark.range(0, 1000, 2).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "1 AS label")

    sample = row_multiset(sample_labelled_docs(docs, labels_df, 40))

    assert sample.total() == 40
    assert sample == row_multiset(
        sample_labelled_docs(docs.union(docs), labels_df.repartition(7), 40)
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    labels_df = create_df(
        spark,
        [(1, 0), (5, 1), (5, 0), (6, None), (None, 1), (9, 1), (10, 0)],
        LABEL_SCHEMA,
    )

    scores = collect_scores(
        spark,
        train_quality_model(documents(spark, EDGE_CASE_ROWS), labels_df, steps=40),
        EDGE_CASE_ROWS,
    )

    assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[
        1
    ] < 0.3 < scores[4] == scores[5]


def test_scores_default_to_one_half_without_labels(spark):
    network = train_quality_model(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )

    assert collect_scores(spark, network, EDGE_CASE_ROWS[:4]).tolist() == [0.5] * 4
    assert not collect_scores(spark, network, []).size

"""Test weighted MinHash against exact pairwise weighted Jaccard similarity."""

import math
import tracemalloc
from collections import Counter
from itertools import combinations
from statistics import median_low

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import row_multiset, count_shuffle_bytes
from tidelake.llm import near_dedup
from tidelake.llm import shingles as shingles_module
from tidelake.llm.near_dedup import (
    find_near_duplicates,
    weighted_minhash,
    drop_near_duplicates,
)
from tidelake.llm.shingles import compute_tfidf_vectors


def reference_tfidf_vectors(texts: list[str | None]) -> list[Counter]:
    term_freqs = []
    for text in texts:
        words = (text or "").lower().encode().split()
        term_freqs.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        )
    doc_freqs = Counter(shingle for tf in term_freqs for shingle in tf)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + n))
        for shingle, n in doc_freqs.items()
    }
    return [
        Counter({shingle: n * idf[shingle] for shingle, n in tf.items()})
        for tf in term_freqs
    ]


def plain_levelled(vector: Counter) -> Counter:
    return vector & Counter(dict.fromkeys(vector, median_low(vector.values())))


def reference_clusters(texts: list[str]) -> list[tuple]:
    vectors, labels = reference_tfidf_vectors(texts), list(range(len(texts)))
    weightings = vectors, map(plain_levelled, vectors)
    pairs = (
        pair
        for weighting in weightings
        for pair in combinations(enumerate(weighting), 2)
    )
    for (i, left), (j, right) in pairs:
        if (
            labels[i] != labels[j]
            and (left & right).total() >= 0.8 * (left | right).total()
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate variants on both sides of the similarity threshold, an edit chain, and texts sharing a passage."""
    texts = [
        replace_random_words(generate_text(base_seed, 150), seed % 5, seed)
        for base_seed in (1, 2)
        for seed in range(30)
    ]
    texts.append(generate_text(3, 200))
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], 2, seed))
    return texts + [
        f"{generate_text(4, 100)} {generate_text(seed, 8 + seed % 20)}"
        for seed in range(10, 40)
    ]


def test_tfidf_weights_match_reference(spark):
    rows = [*EDGE_CASE_ROWS, (20, "a b c d e " * 4), (21, "A  b\nc d e f")]

    actual = compute_tfidf_vectors(documents(spark, rows), 5).collect()

    expected = reference_tfidf_vectors([text for _, text in rows])
    assert Counter(
        (row.doc.doc_id, *np.sort(np.frombuffer(row.weights, np.float32)).round(3))
        for row in actual
    ) == Counter(
        (doc_id, *np.sort(np.float32(list(vector.values()))).round(3))
        for (doc_id, _), vector in zip(rows, expected, strict=True)
    )


@pytest.mark.parametrize("n_shingles", [2, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_shingles):
    rng = np.random.default_rng(n_shingles)
    shingles = rng.integers(2**63, size=n_shingles).astype(np.uint64)
    left, right = rng.uniform(0.2, 30, (2, n_shingles)).astype(np.float32)

    signature = weighted_minhash(shingles, left, 4000)
    collisions = signature == weighted_minhash(shingles[1:], right[1:], 4000)

    right[0] = 0
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collisions.mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("block_vectors", [3, near_dedup.BLOCK_VECTORS])
def test_clusters_are_connected_components_of_similar_pairs(
    spark, monkeypatch, block_vectors
):
    monkeypatch.setattr(near_dedup, "BLOCK_VECTORS", block_vectors)
    texts = make_near_duplicate_texts()

    clusters_df = find_near_duplicates(documents(spark, list(enumerate(texts))))

    assert row_multiset(clusters_df) == row_multiset(reference_clusters(texts))


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    clusters = []
    for n_duplicates in (1, 20, 300):
        text = generate_text(n_duplicates, 200)
        clusters.append(
            [
                text,
                *(replace_random_words(text, 3, seed) for seed in range(n_duplicates)),
            ]
        )
    clusters.append([replace_random_words(text, 12, 0)])
    rows = [
        (1000 * i + j, text)
        for i, cluster in enumerate(clusters)
        for j, text in enumerate(cluster)
    ]

    cluster_sizes_df = (
        find_near_duplicates(documents(spark, rows)).groupBy("class_id").count()
    )

    assert row_multiset(cluster_sizes_df) == row_multiset(
        [(0, 2), (1000, 21), (2000, 301), (3000, 1)]
    )


def test_edge_case_rows_cluster_only_with_equivalent_texts(spark):
    clusters_df = find_near_duplicates(documents(spark, [*EDGE_CASE_ROWS, (11, " A ")]))

    blanks = [(doc_id, None, 4, doc_id is None) for doc_id in (None, 1, 2, 3)]
    duplicates = [(4, 4, 2, True), (11, 4, 2, False), (5, 5, 2, True), (5, 5, 2, True)]
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (6, 6, None, -(2**63), 2**63 - 1, 9, 10)
    ]
    assert row_multiset(clusters_df) == row_multiset(blanks + duplicates + singletons)


def test_keeps_one_row_per_cluster_and_preserves_all_columns(spark):
    text = generate_text(1, 300)
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (7, replace_random_words(text, 1, 0)),
            (2, generate_text(2, 9)),
        ],
    )

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df
    ) == row_multiset(docs.filter("doc_id < 7").distinct())


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_unique_texts_are_kept_without_being_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{pos}" for pos in range(300)))
        for doc_id in range(200)
    ]
    duplicates = [rows[0], (200, rows[1][1]), (201, f"{rows[2][1]} more")]

    deduped_df = drop_near_duplicates(documents(spark, rows + duplicates))

    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(rows)
    assert count_shuffle_bytes(deduped_df) < sum(len(text) for _, text in rows) / 5


def test_tfidf_peak_memory_is_a_small_multiple_of_batch_size():
    words = np.random.default_rng(0).integers(100_000, 150_000, (2400, 500))
    texts = [" ".join(map(str, row)) for row in words.tolist()]
    batch = pa.table(
        {"doc": range(len(texts)), "text": texts, "batch": [0] * len(texts)}
    )

    tracemalloc.start()
    try:
        idf = shingles_module._compute_partition_idf(
            shingles_module._count_by_partition(batch, 5, 4), len(texts)
        )
        vectors = shingles_module._build_vectors(batch, idf, 5, len(texts), 0.8)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert len(vectors) == len(texts) and peak_bytes < 10 * batch.nbytes

"""Test radix-partitioned exact deduplication against a group-by on the full text."""

from collections import defaultdict

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset
from tidelake.llm.exact_dedup import (
    INITIAL_CHUNK_BYTES,
    find_exact_duplicates,
    drop_exact_duplicates,
)

# Texts that end at, before and after a chunk boundary, or differ only in their last byte.
BOUNDARY_TEXTS = [
    "x" * (INITIAL_CHUNK_BYTES + offset) + suffix
    for offset in (-1, 0, 5000)
    for suffix in ("", "\0", "é", "è")
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(["A", "a ", "é", "é", *BOUNDARY_TEXTS * 2], start=100),
]


def test_groups_identical_texts_and_keeps_one_row_per_group(spark):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected += [(doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)]

    assert row_multiset(
        find_exact_duplicates(documents(spark, ROWS)).drop("carried")
    ) == row_multiset(expected)


def test_deduplication_preserves_all_columns(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None)])

    deduped_df = drop_exact_duplicates(docs)

    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df
    ) == row_multiset(docs.filter("doc_id > 1").distinct())


def test_handles_heavily_skewed_duplicate_group(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, -1, id)) AS text"
    )

    duplicate_groups = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
    )

    assert row_multiset(duplicate_groups.count()) == row_multiset(
        [(29_997, 10_000, True, 1), (29_997, 10_000, False, 9999)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()

"""Test token attribution against a brute-force reference using another tokenizer library's offsets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, get_executed_plan, create_df
from tidelake.llm.queries import BYTE_RANKS, get_tokenizer_path
from tidelake.llm.token_counts import (
    CrossingPolicy,
    concat_fields,
    line_sections,
    count_tokens_per_section,
)

SECTIONS_SCHEMA = "parts ARRAY<STRUCT<name: STRING, start: INT, end: INT>>"
CROSSING_SORT_KEYS = {
    CrossingPolicy.FIRST: lambda left, right: left,
    CrossingPolicy.LAST: lambda left, right: -right,
    CrossingPolicy.LARGEST_OVERLAP: lambda left, right: left - right,
}


@pytest.fixture(scope="module")
def spans():
    """Return a function that computes reference token character spans with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def run_token_count(docs_df, sections, **options):
    return count_tokens_per_section(
        docs_df, sections, get_tokenizer_path(BYTE_RANKS), **options
    )


@pytest.mark.parametrize("crossing", CrossingPolicy)
def test_assigns_tokens_to_sections_by_crossing_policy(spark, spans, crossing):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(250):
        text = f"{generate_text(doc_id, 6)}  😀漢 it's\n\n{generate_text(doc_id + 1000, 4)}"
        sections = [
            ("part", rng.randint(-5, 60), rng.randint(0, 90))
            for _ in range(1 + doc_id % 5)
        ]
        rows.append((doc_id, text, sections))
        token_counts, crossing_counts = Counter(), Counter()
        for start, end in spans(text):
            overlaps = [
                (max(start, lower), min(end, upper)) for _, lower, upper in sections
            ]
            candidates = [i for i, (left, right) in enumerate(overlaps) if left < right]
            assigned = min(
                candidates,
                key=lambda i: CROSSING_SORT_KEYS[crossing](*overlaps[i]),
                default=None,
            )
            token_counts[assigned] += 1
            crossing_counts[assigned] += assigned is not None and overlaps[
                assigned
            ] != (start, end)
        expected += [
            (
                doc_id,
                i,
                *section,
                token_counts[i],
                crossing_counts[i],
                token_counts.total(),
                token_counts[None],
            )
            for i, section in enumerate(sections)
        ]

    result_df = run_token_count(
        documents(spark, rows, SECTIONS_SCHEMA), col("parts"), crossing=crossing
    )

    assert row_multiset(result_df) == row_multiset(
        expected
    ) and "Exchange" not in get_executed_plan(result_df)


def test_line_sections_cover_all_tokens_and_characters_in_edge_cases(spark, spans):
    rows = [*EDGE_CASE_ROWS, (11, "title\n\n\nbody\n"), (12, f"a{' ' * 1_100_000}b")]

    actual = run_token_count(documents(spark, rows), line_sections()).collect()

    token_counts, char_counts = Counter(), Counter()
    for doc_id, text in rows:
        token_counts[doc_id] += len(spans(text))
        char_counts[doc_id] += len(text or "")
    for row in actual:
        token_counts[row.doc_id] -= row.n_tokens
        char_counts[row.doc_id] -= row.end - row.start
    assert not any(
        [
            *token_counts.values(),
            *char_counts.values(),
            *(row.n_unassigned for row in actual),
        ]
    )
    lines = [row[2:5] for row in actual if row.doc_id == 11]
    assert lines == [("title", 0, 6), ("body", 6, 7), ("body", 7, 8), ("body", 8, 13)]


def test_concatenated_fields_are_tokenized_together(spark):
    df = create_df(
        spark,
        [(1, "Hel", None, "lo world")],
        "doc_id INT, a STRING, b STRING, c STRING",
    )

    result_df = run_token_count(
        concat_fields(df, ["a", "b", "c"], separator=""), col("sections")
    )

    assert row_multiset(
        result_df.select("name", "n_tokens", "n_crossing", "doc_tokens")
    ) == row_multiset([("a", 1, 1, 2), ("b", 0, 0, 2), ("c", 1, 0, 2)])


def test_tokens_without_a_section_are_unassigned(spark):
    invalid_sections = [None, ("open", None, 5), ("open", 0, None)]
    docs_df = documents(
        spark,
        [(1, "a b", None), (2, "a b", []), (3, "a b", invalid_sections)],
        SECTIONS_SCHEMA,
    )

    result_df = run_token_count(docs_df, col("parts")).select(
        "doc_id", "n_tokens", "n_unassigned"
    )

    assert row_multiset(result_df) == row_multiset(
        [(1, None, 2), (2, None, 2), *[(3, 0, 2)] * 3]
    )


def test_empty_input_returns_no_sections(spark):
    assert run_token_count(documents(spark, []), line_sections()).isEmpty()

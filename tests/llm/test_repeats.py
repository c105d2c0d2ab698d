"""Test BWT construction and merging against sorted suffixes, and repeat removal against window counts."""

import random
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import row_multiset
from tidelake.llm import repeats
from tidelake.llm.bwt import merge_transforms, transform
from tidelake.llm.repeats import remove_repeats

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)
    | st.binary(max_size=300),
    min_size=1,
    max_size=5,
)


def assert_repeat_removal_matches_reference(
    spark, rows: list[tuple], window: int
) -> None:
    texts = [(text or "").encode() for _, text in rows]
    ngrams_by_doc = [
        [data[i : i + window] for i in range(len(data) - window + 1)] for data in texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), data, ngrams in zip(rows, texts, ngrams_by_doc, strict=True):
        repeat_mask = bytearray(len(data))
        for i, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", repeat_mask))
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        expected.append((doc_id, len(data), spans, retained_bytes))

    result_rows = remove_repeats(documents(spark, rows), window).collect()

    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert row_multiset(actual) == row_multiset(expected)


def all_suffix_positions(strings: list[bytes]) -> list[tuple[int, int]]:
    return [
        (i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    ]


@given(STRINGS)
def test_bwt_lists_preceding_byte_of_each_sorted_suffix(strings):
    suffixes = [
        (strings[i][offset:], i, strings[i][:offset])
        for i, offset in all_suffix_positions(strings)
    ]

    bwt = transform(pa.array(strings))

    last_column = [
        None if i in bwt.whole_rows else byte for i, byte in enumerate(bwt.preceding)
    ]
    assert last_column == [
        prefix[-1] if prefix else None for _, _, prefix in sorted(suffixes)
    ]


@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 70))
def test_merged_bwt_matches_global_suffix_order(shards, depth):
    strings = [string for shard in shards for string in shard]

    merged = merge_transforms([transform(pa.array(shard)) for shard in shards], depth)

    positions = list(zip(merged.owners.tolist(), merged.lengths.tolist(), strict=True))
    assert sorted(positions) == all_suffix_positions(strings)
    prefixes = [
        strings[i][len(strings[i]) - length :][:depth] for i, length in positions
    ]
    sorted_prefixes = sorted(prefixes)
    assert merged.intervals.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_removes_repeats_of_at_least_200_bytes_within_document_boundaries(spark):
    passage = generate_text(20, 100).encode("ascii", "ignore").decode()
    intra_doc_repeat = generate_text(21, 60)
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[200:400]}{delimiter}" for delimiter in "34"),
        *(f"{delimiter}{passage[::-1][:200]}{delimiter}" for delimiter in "éè"),
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        *[generate_text(22, 25), generate_text(23, 25)] * 2,
        *(
            pattern * n
            for pattern, n in [("q", 200), ("r", 201), ("st", 100), ("uvw", 300)]
        ),
        *(replace_random_words(generate_text(24, 400), 4, seed) for seed in range(4)),
        generate_text(9, 40_000)[55_000:75_000],
    ]

    assert_repeat_removal_matches_reference(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, start=100)], 200
    )


@pytest.mark.parametrize("window", [1, 14])
def test_splitting_skewed_anchors_does_not_miss_repeats(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "ANCHOR_LOAD_BYTES", 60)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 20_000)
    rng = random.Random(window)
    texts = ["".join(rng.choices("aab", k=rng.randrange(200))) for _ in range(60)]

    assert_repeat_removal_matches_reference(
        spark, [*enumerate(texts), (99, "xyz")], window
    )


def test_empty_input_returns_no_repeats(spark):
    assert_repeat_removal_matches_reference(spark, [], 200)

"""Test cross-parsing against naive substring search, and language identification on held-out text."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, get_executed_plan
from tidelake.llm.arrays import chunk_texts
from tidelake.llm.language import (
    SuffixAutomaton,
    identify_languages,
    train_language_models,
)

SYLLABLES = {
    "aa": "ka ne mi to ru sa",
    "bb": "ak en im ot ur as",
    "cc": "да не ми то ру са",
}


def count_longest_matches(text: bytes, training_text: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in training_text)
        n_phrases, text = n_phrases + 1, text[max(1, match_length) :]
    return n_phrases


def make_labelled_docs(spark, doc_counts: dict[str, int], first_seed: int = 0):
    rows = [
        (seed, generate_text(seed, 30, SYLLABLES[lang]), lang)
        for i, (lang, n_docs) in enumerate(doc_counts.items())
        for seed in range(first_seed + 1000 * i, first_seed + 1000 * i + n_docs)
    ]
    return documents(spark, rows, "lang STRING")


@given(
    st.text("abé ", max_size=60), st.lists(st.text("abéz ", max_size=30), min_size=1)
)
def test_suffix_automaton_finds_longest_matches(training_text, texts):
    [chunks] = chunk_texts(pa.array(texts), 64)

    phrase_counts = SuffixAutomaton.of(training_text.encode()).count_phrases(chunks)

    assert phrase_counts.tolist() == [
        count_longest_matches(text.encode(), training_text.encode()) for text in texts
    ]


def test_identifies_held_out_texts_despite_class_imbalance(spark):
    models = train_language_models(
        make_labelled_docs(spark, {"aa": 400, "bb": 8, "cc": 2})
    )
    held_out_df = make_labelled_docs(
        spark, dict.fromkeys(SYLLABLES, 20), first_seed=500
    )

    predictions_df = identify_languages(
        held_out_df.selectExpr("doc_id", "upper(text) AS text"), models
    )

    assert row_multiset(predictions_df.drop("score")) == row_multiset(
        held_out_df.select("doc_id", "lang")
    )
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_prediction_uses_full_text_not_just_prefix(spark):
    models = train_language_models(make_labelled_docs(spark, {"aa": 20, "bb": 20}))
    text = f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 9000, SYLLABLES['bb'])}"

    assert (
        identify_languages(documents(spark, [(1, text)]), models).first().lang_pred
        == "bb"
    )


def test_training_samples_respect_byte_budget(spark):
    docs = make_labelled_docs(spark, {"aa": 200, "bb": 200, "cc": 1})

    models = train_language_models(docs, total_bytes=3072)

    assert set(models) == set(SYLLABLES)
    assert all(0 < model.specimen_bytes < 1030 for model in models.values())
    with pytest.raises(ValueError, match="2 languages at most"):
        train_language_models(docs, total_bytes=512)


def test_texts_without_letters_are_undetermined_and_ties_pick_first_language(spark):
    training_rows = [
        (*row, lang) for row in EDGE_CASE_ROWS for lang in ("y", "x", None)
    ]
    models = train_language_models(documents(spark, training_rows, "lang STRING"))

    predictions_df = identify_languages(documents(spark, EDGE_CASE_ROWS), models)

    assert row_multiset(predictions_df) == row_multiset(
        [
            (
                (doc_id, "x", 0.5)
                if any(map(str.isalpha, text or ""))
                else (doc_id, "und", 0.0)
            )
            for doc_id, text in EDGE_CASE_ROWS
        ]
    )


def test_handles_empty_training_and_prediction_input(spark):
    empty_df = documents(spark, [], "lang STRING")

    assert train_language_models(empty_df) == {}
    assert row_multiset(
        identify_languages(documents(spark, [(1, "a")]), {})
    ) == row_multiset([(1, "und", 0.0)])
    assert identify_languages(empty_df, {"x": SuffixAutomaton.of(b"x")}).isEmpty()

"""Test Viterbi decoding against brute-force search, and toxicity scores for unseen obfuscations.

The insults and their obfuscated forms are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df
from tidelake.llm.deobfuscation import (
    DROPPED,
    N_SYMBOLS,
    ORDER,
    ChannelCosts,
    Lattice,
    viterbi_decode,
    build_lattice,
    restore,
)
from tidelake.llm.toxicity import train_toxicity_model, toxicity_score

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id BIGINT, label INT"
RANDOM_MODEL = np.random.default_rng(0).integers(
    60, size=N_SYMBOLS**ORDER, dtype=np.uint8
)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        insult = rng.choice(INSULTS) if doc_id % 4 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {insult} {generate_text(-doc_id - 1000, 30)}.",
            )
        )
        labels.append((doc_id, int(bool(insult))))
    return train_toxicity_model(
        documents(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    )


def collect_scores(spark, model, rows: list[tuple]) -> list[float]:
    return [
        row[0] for row in documents(spark, rows).select(toxicity_score(model)).collect()
    ]


def path_cost(lattice: Lattice, path: tuple[int, ...]) -> int:
    total = sum(int(lattice.costs[i]) for i in path)
    context = 0
    emitted = [i for i in path if lattice.characters[i] != DROPPED]
    for symbol in [*lattice.symbols[emitted].tolist(), 0]:
        ngram = context * N_SYMBOLS + symbol
        total = total + int(RANDOM_MODEL[ngram])
        context = symbol and ngram % N_SYMBOLS ** (ORDER - 1)
    return total


@given(st.lists(st.text("aab1$. é", min_size=1, max_size=7), min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path(spans):
    lengths = np.array(list(map(len, spans)))
    lattice = build_lattice(
        np.array(list(map(ord, "".join(spans)))), lengths, ChannelCosts()
    )

    decoded = viterbi_decode(lattice, lengths, RANDOM_MODEL)

    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = product(
            *(
                range(lattice.offsets[pos], lattice.offsets[pos + 1])
                for pos in positions
            )
        )
        costs = {
            tuple(lattice.characters[list(path)]): path_cost(lattice, path)
            for path in paths
        }
        assert costs[tuple(decoded[positions])] == min(costs.values())


@pytest.mark.parametrize(
    "written, meant",
    [
        ("ka 1d10t ne", "ka idiot ne"),
        ("5TUP1D!!", "stupid!!"),
        ("ka l o s e r, ne", "ka loser, ne"),
        ("i.d.i.o.t", "idiot"),
        ("(1d107) $tup!d", "(idiot) stupid"),
        ("lloosseerr", "loser"),
        ("stuuuuupiiid", "stupid"),
        ("w 0 r t h l 3 $ $", "worthless"),
        ("w000rthlesssss", "worthless"),
        ("Kane, mito\n2024: 15 + 3 $", "kane, mito 2024: 15 + 3 $"),
        ("", ""),
    ],
)
def test_restore_deobfuscates_insults_and_preserves_plain_words(model, written, meant):
    assert restore(pa.array([written]), model.characters).tolist() == [meant]


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    suffixes = ["", "Idiot", "1d10t", "s t u p i d", "looooser!", "w-0-r-t-h-l-e-s-s"]
    rows = [
        (n, f"{generate_text(5000, n)} {suffix}")
        for suffix in suffixes
        for n in (5, 50_000)
    ]

    scores = collect_scores(spark, model, rows)

    assert max(scores[:2]) < 0.1 and min(scores[2:]) > 0.8


def test_training_and_scoring_handle_edge_cases(spark, model):
    labels_df = create_df(
        spark,
        [(1, 1), (5, 1), (5, 0), (6, None), (None, 1), (9, 0), (77, 1)],
        LABEL_SCHEMA,
    )
    edge_case_model = train_toxicity_model(documents(spark, EDGE_CASE_ROWS), labels_df)

    assert all(
        0 <= score <= 1
        for score in collect_scores(spark, edge_case_model, EDGE_CASE_ROWS)
    )
    null_score, empty_score, *other_scores = collect_scores(
        spark, model, EDGE_CASE_ROWS
    )
    assert null_score == empty_score and max(empty_score, *other_scores) < 0.3


def test_scores_are_zero_without_training_labels(spark):
    model = train_toxicity_model(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )

    assert collect_scores(spark, model, [(1, "idiot"), (2, None)]) == [0, 0]
    assert collect_scores(spark, model, []) == []

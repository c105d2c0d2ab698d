"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "doc row score size count group start data word ids node label kept weight".split()
)


@cache
def _build_vocabulary(syllables: tuple[str, ...]) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(600)]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka ne mi to ru sa lo bé ßu wen"
) -> str:
    """Generate text in a synthetic language. Texts from different seeds share no passages."""
    return " ".join(
        random.Random(seed).choices(
            _build_vocabulary(tuple(syllables.split())), k=n_words
        )
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


# Nulls, empty and very long texts, duplicate rows, a duplicate ID, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "a"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (6, generate_text(6, 70)),
    (6, generate_text(7, 60)),
    (None, generate_text(8, 50)),
    (None, None),
    (-(2**63), "12 345 ?!"),
    (2**63 - 1, "\x00 İstanbul, ΟΔΟΣ. é, 漢字。😀 x y <|endoftext|>z"),
    (9, generate_text(9, 40_000)),
    (10, "z" * 70_000),
]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns with colliding names."""
    docs = create_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_schema])),
    )
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("clash")))

"""Test mix targets against iterative budget redistribution, and reported usage against output tokens."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, explode, lit, sequence

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset, get_executed_plan, create_df
from tidelake.llm.mixing import permute_index, plan_mix

WEIGHTS = {
    "huge": 1.0,
    "large": 2.0,
    "small": 3.0,
    "tiny": 3.0,
    None: 1.0,
    "blank": 2.0,
}
DOC_COUNTS = {
    "huge": 150,
    "large": 40,
    "small": 22,
    "tiny": 2,
    None: 12,
    "unweighted": 5,
}
# Each token encodes its document ID and its position in that document.
ROWS = [
    (doc_id, " \n".join(f"{doc_id}:{pos}" for pos in range(doc_id * 7 % 61)), source)
    for doc_id, source in enumerate(Counter(DOC_COUNTS).elements())
] + [(-1, None, "blank"), (-2, " ", "blank")]


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(rows: list[tuple], share: float) -> dict[str | None, float]:
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += count_tokens(text)
    targets, remaining_budget = (
        dict.fromkeys(token_counts, 0.0),
        share * token_counts.total(),
    )
    active = WEIGHTS.keys() & token_counts.keys()
    while active:
        tokens_per_weight = remaining_budget / sum(WEIGHTS[source] for source in active)
        targets |= {
            source: min(tokens_per_weight * WEIGHTS[source], 3 * token_counts[source])
            for source in active
        }
        capped = {
            source for source in active if targets[source] == 3 * token_counts[source]
        }
        remaining_budget, active = (
            remaining_budget - sum(map(targets.get, capped)),
            capped and active - capped,
        )
    return targets


def build_mix_plan(spark, rows: list[tuple], **options):
    weights_df = create_df(spark, list(WEIGHTS.items()), "source STRING, weight DOUBLE")
    docs = documents(spark, rows, "source STRING")
    return plan_mix(
        docs, weights_df, **{"block_tokens": 16, "shard_blocks": 20} | options
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark, ROWS)


def test_permute_index_is_bijective_and_varies_by_key(spark):
    cases_df = create_df(
        spark, [(n, key) for n in (1, 2, 7, 1000) for key in (0, 1)], "n LONG, key INT"
    )
    indices_df = cases_df.withColumn("at", explode(sequence(lit(0), col("n") - 1)))

    permutations = defaultdict(list)
    for row in indices_df.withColumn(
        "to", permute_index(indices_df.at, indices_df.n, indices_df.key)
    ).collect():
        permutations[row.n, row.key].append(row.to)

    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert (
        abs(
            np.corrcoef([range(1000), permutations[1000, 0], permutations[1000, 1]])
            - np.eye(3)
        ).max()
        < 0.1
    )


@pytest.mark.parametrize(
    "rows, share",
    [
        (ROWS, 1.0),
        (ROWS, 5.0),
        (
            [
                (*row, ["huge", None, "tiny"][i // 2 % 3])
                for i, row in enumerate(EDGE_CASE_ROWS)
            ],
            1.0,
        ),
        ([(1, None, None)], 1.0),
        ([], 1.0),
    ],
    ids=[
        "some sources exhausted",
        "all sources exhausted",
        "odd rows",
        "no tokens",
        "no rows",
    ],
)
def test_each_source_is_sampled_evenly_to_its_token_target(spark, rows, share):
    usage_rows = build_mix_plan(spark, rows, share=share).usage().collect()

    targets = reference_targets(rows, share)
    assert row_multiset(
        [(row.doc_id, row.size, row.target) for row in usage_rows]
    ) == row_multiset(
        [
            (doc_id, count_tokens(text), float(targets[source]))
            for doc_id, text, source in rows
        ]
    )
    sampled_by_source = Counter()
    for row in usage_rows:
        sampled_by_source[row.source_size, row.target] += row.taken
        epochs = round(row.target) // max(1, row.source_size)
        assert epochs * row.size <= row.taken <= min(3, epochs + 1) * row.size
    assert all(
        abs(n_sampled - target) <= 0.5
        for (_, target), n_sampled in sampled_by_source.items()
    )


def test_blocks_and_documents_contain_exactly_the_sampled_tokens(mix):
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()

    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        token for row in mixed_df.collect() for token in row.text.split()
    )
    tokens_per_doc = Counter(
        int(token.partition(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == +Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert mixed_df.columns == mix.docs.columns
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * len(WEIGHTS)


def test_source_counts_per_shard_have_binomial_mean_and_variance(spark):
    rows = [(1, "a " * 6000, "huge"), (2, "b " * 6000, "small")]

    slots_df = build_mix_plan(spark, rows, block_tokens=1).slots

    counts = (
        slots_df.groupBy("shard")
        .agg(count_if(col("source_no") == 1))
        .toPandas()
        .iloc[:, 1]
    )
    assert counts.mean() == 20 / 4 and counts.var() == pytest.approx(
        20 * 3 / 16, rel=0.2
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, mix, settings):
    settings({"spark.sql.shuffle.partitions": "5"})

    assert row_multiset(build_mix_plan(spark, ROWS[::-1]).usage()) == row_multiset(
        mix.usage()
    )
    assert row_multiset(build_mix_plan(spark, ROWS, seed=1).usage()) != row_multiset(
        mix.usage()
    )


def test_executed_plan_has_no_python_udfs_or_nested_loop_joins(mix):
    plan = get_executed_plan(mix.documents())

    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )

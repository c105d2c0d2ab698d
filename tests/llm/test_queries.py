"""Test the predefined corpus queries and the pipeline on shared and edge-case datasets."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, row_multiset, create_df, select
from tidelake.llm import queries, stages
from tidelake.llm.queries import read_table
from tidelake.session import checkpoint_to_parquet, get_shared_root


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def folder(extracts) -> str:
    return extracts["medium"]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact duplicates", "nearest embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), folder, statement)


@pytest.mark.parametrize(
    "query, prediction, truth, least_accuracy",
    [
        (queries.language_predictions, "lang_pred", "lang FROM documents", 0.97),
        (queries.toxicity_predictions, "predicted", "toxic FROM labels", 0.98),
        (queries.quality_predictions, "predicted", "quality FROM labels", 0.98),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_accuracy_meets_threshold(
    spark, extracts, query, prediction, truth, least_accuracy
):
    predictions = query(spark, extracts["large"]).toPandas()

    labels = select(extracts["large"], f"SELECT doc_id, {truth}")
    held_out = predictions[predictions.held_out].merge(
        labels.set_axis(["doc_id", "truth"], axis=1)
    )
    assert (
        len(held_out) > 500
        and (held_out[prediction] == held_out.truth).mean() >= least_accuracy
    )
    assert predictions.doc_id.is_unique and predictions.score.between(0, 1).all()


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.language_predictions, (2, 4)),
        (queries.toxicity_predictions, (2, 4)),
        (queries.quality_predictions, (0, 5)),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, extracts, tmp_path, query, fold
):
    for table_name, columns in {
        "documents": ["lang"],
        "labels": ["quality", "toxic"],
    }.items():
        masked_columns = {
            column: when(~queries.in_fold(*fold), col(column)) for column in columns
        }
        masked_df = read_table(spark, extracts["small"], table_name).withColumns(
            masked_columns
        )
        masked_df.write.parquet(f"{tmp_path}/{table_name}.parquet")

    assert row_multiset(query(spark, str(tmp_path))) == row_multiset(
        query(spark, extracts["small"])
    )


def test_bpe_round_trip_returns_digests_of_ids_and_decoded_text(spark, extracts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in select(
        extracts["small"], "SELECT doc_id, text FROM documents"
    ).values:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )

    assert row_multiset(
        queries.bpe_round_trip(spark, extracts["small"])
    ) == row_multiset(expected)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_to_parquet(stage(spark, stage_dfs[-1], folder)))
    raw, filtered, exact_deduped, near_deduped, mixed, tokenized = (
        df.toPandas() for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert (
        set(raw.doc_id)
        > set(filtered.doc_id)
        > set(exact_deduped.doc_id)
        > set(near_deduped.doc_id)
    )
    labels = select(folder, "FROM labels")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() > 0.97
    assert sorted(exact_deduped.text) == sorted(set(filtered.text))
    assert (
        set(mixed.doc_id) < set(near_deduped.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    n_words = [df.text.str.split().str.len().sum() for df in (near_deduped, mixed)]
    assert n_words[1] == pytest.approx(
        n_words[0], abs=near_deduped.source.nunique() / 2
    )
    assert (mixed.n_chars == mixed.text.str.len()).all()
    assert Counter(tokenized.doc_id) == Counter(mixed.doc_id)
    assert row_multiset(corpus_pipeline.run(spark, folder).drop("ids")) == row_multiset(
        stage_dfs[-1].drop("ids")
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_stages_handle_edge_cases_and_clean_up_scratch_dirs(spark, tmp_path, rows):
    create_df(spark, [], "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    padded_rows = [(*row, None, None, None) for row in rows]
    docs = documents(spark, padded_rows, "lang STRING, source STRING, n_chars BIGINT")
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    existing_scratch_dirs = set(shared_root.glob("scratch-*"))

    *doc_dfs, tokenized_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )

    assert all(df.dtypes == docs.dtypes for df in doc_dfs)
    counts = [df.count() for df in (*doc_dfs, tokenized_df)]
    assert counts == ([14, 11, 10, 10, 14] if rows else [0] * 5)
    assert set(shared_root.glob("scratch-*")) == existing_scratch_dirs


@pytest.mark.parametrize(
    "stage", [stages.drop_exact_copies, stages.drop_near_copies, stages.mix_sources]
)
def test_task_retries_do_not_change_results(spark, extracts, stage):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    docs = read_table(spark, extracts["small"], "documents")
    flaky_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)

    assert row_multiset(stage(spark, flaky_df, "")) == row_multiset(
        stage(spark, docs, "")
    )

"""Queries that run the corpus operators on a folder of tables with production parameters.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    length,
    row_number,
    sha2,
    size,
)

from tidelake.llm.bpe import decode, encode
from tidelake.llm.corpus import text_bytes
from tidelake.llm.exact_dedup import find_exact_duplicates
from tidelake.llm.language import identify_languages, train_language_models
from tidelake.llm.mixing import plan_mix
from tidelake.llm.near_dedup import find_near_duplicates
from tidelake.llm.neighbours import find_nearest_neighbours
from tidelake.llm.quality import Network, train_quality_model, quality_score
from tidelake.llm.repeats import remove_repeats
from tidelake.llm.token_counts import line_sections, count_tokens_per_section
from tidelake.llm.toxicity import train_toxicity_model, toxicity_score

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Flag the documents in the given fold as held out of training. Null ids belong to no fold."""
    fold_id = crc32(col("doc_id").cast("string")) % n_folds
    return fold_id.eqNullSafe(fold).alias("held_out")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its retained copy. The digest is reported but not used for grouping."""
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", digest)
    groups = find_exact_duplicates(docs, carry=["text_sha256"])
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "carried.text_sha256"
    )


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, folder, "toxic", held_out)
    )
    return _predict_held_out(docs, held_out, toxicity_score(model))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def source_mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that a corpus-sized source mix uses from each document."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).usage()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    decoded = decode(
        encode(read_table(spark, folder, "documents"), tokenizer_path), tokenizer_path
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte passages that occur more than once and summarise the result per document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's title and in each line of its body."""
    docs = read_table(spark, folder, "documents")
    return count_tokens_per_section(
        docs, line_sections(), get_tokenizer_path(BYTE_RANKS)
    )


def train_quality_network(spark: SparkSession, docs: DataFrame, folder: str) -> Network:
    """Train the quality classifier on the 80% of the labels that are not held out."""
    return train_quality_model(
        docs, _read_training_labels(spark, folder, "quality", in_fold(0, 5))
    )


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality."""
    docs = read_table(spark, folder, "documents")
    return _predict_held_out(
        docs, in_fold(0, 5), quality_score(train_quality_network(spark, docs, folder))
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )

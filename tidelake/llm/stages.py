"""Pipeline stages that turn raw documents into token ids.

Each stage takes a Spark session, the previous stage's output and the folder of input tables. All
but the last preserve their input columns, regardless of name. Null text is treated as empty, other
nulls are passed through, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tidelake.llm.bpe import decode, encode
from tidelake.llm.exact_dedup import drop_exact_duplicates
from tidelake.llm.mixing import plan_mix
from tidelake.llm.near_dedup import drop_near_duplicates
from tidelake.llm.quality import quality_score
from tidelake.llm.queries import (
    DECISION_THRESHOLD,
    WORD_TOKENIZER,
    assign_cyclic_weights,
    train_quality_network,
    read_table,
    get_tokenizer_path,
)
from tidelake.session import (
    Scratch,
    checkpoint_to_parquet,
    checkpoints_released,
    shuffles_released,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out documents the quality classifier rejects. Keep all rows if there are no labels."""
    return docs.filter(
        quality_score(train_quality_network(spark, docs, folder)) >= DECISION_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, drop or truncate documents so that each source has exactly its target word count."""
    mixed = plan_mix(docs, assign_cyclic_weights(docs)).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text per row, keeping duplicates."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    decoded = decode(encode(docs, tokenizer_path), tokenizer_path)
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


def run_stages(spark: SparkSession, folder: str, stages: Sequence[Stage]) -> DataFrame:
    """Run ``stages`` in order on the folder's documents, materialising each stage's output."""
    docs = read_table(spark, folder, "documents")
    *upstream_stages, (_, final_stage) = stages
    with Scratch() as scratch, shuffles_released(spark):
        for stage_idx, (_, stage) in enumerate(upstream_stages):
            with checkpoints_released():
                previous_docs, docs = docs, scratch.table(stage(spark, docs, folder))
            if stage_idx:
                scratch.release(previous_docs)
        return checkpoint_to_parquet(final_stage(spark, docs, folder))

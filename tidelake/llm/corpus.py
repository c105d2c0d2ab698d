"""Shared helpers and conventions for operators that process document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_FRACTION_STEPS = 1 << 53


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where Spark cannot spill them.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, "6m")


def sanitised_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def document_key(*content_columns: str) -> Column:
    """Build a ``doc`` key for joining results back to rows, even with null or duplicate ids.

    Rows with the same ``doc_id``, ``text`` and ``content_columns`` values share a key.
    """
    return struct("doc_id", F.hash("text", *content_columns).alias("content")).alias(
        "doc"
    )


def fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_FRACTION_STEPS)) / _FRACTION_STEPS


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows of ``doc_id``, ``label`` and ``text``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null ids and labels are ignored. Rows
    are deduplicated by id, keeping the maximum label and text.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so the final top-N task does not receive N rows from every partition.
    candidates = valid_labels.filter(
        fraction("doc_id") * valid_labels.count() < 2 * sample_size
    )
    sampled = candidates.orderBy(fraction("doc_id"), "doc_id").limit(sample_size)
    texts = docs.select("doc_id", sanitised_text()).join(broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

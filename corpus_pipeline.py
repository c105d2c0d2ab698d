"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Usage: spark-submit corpus_pipeline.py <input tables directory> <new output directory>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tidelake import build_session
from tidelake.llm import stages

STAGES = [
    ("quality", stages.keep_good_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("mix", stages.mix_sources),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each."""
    return stages.run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)

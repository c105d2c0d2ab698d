"""Replay recorded deliveries as files, to backfill a lakehouse or test a job.

CSV deliveries are recorded one row per line, as ``file_name``, ``line_seq`` and ``line_text``.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, url_encode

from tidelake.files import FileStore
from tidelake.functions.csv_text import is_blank
from tidelake.operators.joins import lookup_join

BATCH = "batch_no"
LINES_PER_FILE = 2_000_000


def write_snapshot_files(
    lines: DataFrame, path: str, max_lines: int = LINES_PER_FILE
) -> None:
    """Write recorded snapshot lines to a new directory, keeping each file's header first.

    Files over ``max_lines`` are split into parts that are written in parallel. Each part repeats
    the original file's first line, so a reader that skips headers gets the same rows.
    """
    lines = lines.filter(~is_blank("line_text")).select(
        "file_name", "line_seq", "line_text"
    )
    oversized_files = (
        lines.groupBy("file_name")
        .agg(
            ceil(count("*") / max_lines).alias("n_pieces"),
            F.min("line_seq").alias("top"),
        )
        .filter("n_pieces > 1")
    )
    part_expr = """explode(CASE WHEN line_seq = top THEN sequence(0L, n_pieces - 1)
                             ELSE array(coalesce(pmod(xxhash64(line_seq), n_pieces), 0L)) END)"""
    output_df = lookup_join(lines, oversized_files, "file_name").selectExpr(
        "url_encode(file_name) AS file_name",
        f"{part_expr} AS piece",
        "line_seq",
        "line_text",
    )
    (
        output_df.selectExpr(
            "concat(piece, '-', file_name) AS file", "line_seq", "line_text"
        )
        .repartition("file")
        .sortWithinPartitions("file", "line_seq")
        .drop("line_seq")
        .write.partitionBy("file")
        .text(path)
    )


class Deliveries:
    """Batches of change files, staged next to a landing directory until they are delivered."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.landing = landing_dir
        self._files = FileStore(spark, landing_dir)
        self._files.make_folder(landing_dir)
        batch_dirs = self._files.subfolders(_waiting(landing_dir))
        self._folders = {int(name.partition("=")[2]): name for name in batch_dirs}
        self.batches = sorted(self._folders)

    @classmethod
    def of_rows(cls, changes: DataFrame, landing_dir: str) -> "Deliveries":
        """Stage typed changes as Parquet files, keeping ``batch_no`` as a data column."""
        output_df = changes.withColumn("delivery", col(BATCH))
        output_df.write.partitionBy("delivery").parquet(_waiting(landing_dir))
        return cls(changes.sparkSession, landing_dir)

    @classmethod
    def of_lines(
        cls, lines: DataFrame, landing_dir: str, keep_files: bool = False
    ) -> "Deliveries":
        """Stage recorded lines as CSV files, partitioned by ``batch_no``.

        Change files have no header, so each batch is compacted into a few large files. With
        ``keep_files``, each batch is instead subpartitioned by URL-encoded ``file_name``.
        """
        output_df = lines.select(BATCH, "line_text")
        if keep_files:
            name = url_encode("file_name").alias("file_name")
            output_df = lines.select(BATCH, name, "line_text").hint(
                "rebalance", BATCH, "file_name"
            )
        output_df.write.partitionBy(output_df.columns[:-1]).text(_waiting(landing_dir))
        return cls(lines.sparkSession, landing_dir)

    def deliver(self, *batches: int) -> list[int]:
        """Move any of ``batches`` still staged to the landing directory and return those moved."""
        pending = [batch_no for batch_no in batches if batch_no in self._folders]
        for name in map(self._folders.pop, pending):
            self._files.move(
                f"{_waiting(self.landing)}/{name}", f"{self.landing}/{name}"
            )
        return pending


def deliver_batches(*sources: Deliveries) -> Iterator[int]:
    """Deliver one batch at a time across all sources, yielding its batch number."""
    for batch_no in _list_batch_numbers(sources):
        for source in sources:
            source.deliver(batch_no)
        yield batch_no


def deliver_in_two_halves(*sources: Deliveries) -> Iterator[Sequence[int]]:
    """Deliver the batches in two halves, yielding after each so a stream can restart in between."""
    batches = _list_batch_numbers(sources)
    for half in (batches[: len(batches) // 2], batches[len(batches) // 2 :]):
        for source in sources:
            source.deliver(*half)
        yield half


def _waiting(landing_dir: str) -> str:
    return f"{landing_dir}-waiting"


def _list_batch_numbers(sources: Sequence[Deliveries]) -> list[int]:
    return sorted({batch_no for source in sources for batch_no in source.batches})

"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from tidelake.files import FileStore

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_PARALLEL_JOBS = 8

# Performance tuning only; none of these settings affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE choose the partition count of a cached batch based on its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every batch runs the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHECKPOINT_OWNER: ContextVar["Scratch | None"] = ContextVar(
    "checkpoint_owner", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for repeated merges; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tidelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tidelake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, so they survive executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet supports column pruning and has a known size.
    Size estimates would otherwise compound across loop iterations until query planning stalls.
    """
    if scratch := _CHECKPOINT_OWNER.get():
        return scratch.table(rows)
    return _stored(rows, new_shared_folder(rows.sparkSession, "checkpoint"))


class Scratch:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    The job's result must not depend on them, so materialize it with :func:`checkpoint_to_parquet`.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a new directory under the shared root."""
        path = new_shared_folder(rows.sparkSession, "scratch")
        materialized_df = _stored(rows, path)
        self._folders[materialized_df] = path
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`table` that are no longer needed."""
        for table in tables:
            path = self._folders.pop(table)
            FileStore(table.sparkSession, path).remove(path)


@contextmanager
def checkpoints_released() -> Iterator[None]:
    """On exit, delete the checkpoints that :func:`checkpoint_to_parquet` wrote in the block."""
    with Scratch() as scratch:
        token = _CHECKPOINT_OWNER.set(scratch)
        try:
            yield
        finally:
            _CHECKPOINT_OWNER.reset(token)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the block.

    Spark otherwise waits for garbage collection, so a multi-step job accumulates shuffle files.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).filter("false").select(*null_columns)


def force_executor_evaluation(rows: DataFrame) -> DataFrame:
    """Return the same rows, forcing derived columns to be evaluated on executors.

    The optimizer evaluates projections over local Python data on the driver, before constant
    folding. It would therefore re-parse a constant lookup table for every lookup.
    """
    return rows.withColumn("_once", explode(lit([0]))).drop("_once")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

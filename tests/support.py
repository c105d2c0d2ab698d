"""Test helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def select(data_dir: str, query: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(query).df()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(query)
        assert result_df.columns == [column[0] for column in cursor.description]
        actual = row_multiset(result_df)
        expected = row_multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"surplus: {actual - expected}\nmissing: {expected - actual}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows shuffled."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of uncompressed bytes shuffled."""
    return _sum_plan_metric(df, "Exchange", "dataSize")


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows broadcast."""
    return _sum_plan_metric(df, "BroadcastExchange", "numOutputRows")


def _sum_plan_metric(df: DataFrame, operator: str, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = metric.get().value() if node.nodeName() == operator else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def write_lines(path: Path | str, *lines: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")

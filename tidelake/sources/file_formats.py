"""Read snapshots and change files with a declared schema, and write change files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tidelake.functions.columns import quoted
from tidelake.functions.csv_text import parse_value

Options = Mapping[str, str]

# CSV options for the source database's exports.
SNAPSHOT_CSV = {"sep": ";", "header": "true"}
CHANGE_CSV = {"sep": ",", "header": "false"}
# By default, Spark ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"

_TIME = TimestampNTZType()


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "csv",
    options: Options | None = None,
) -> DataFrame:
    """Read all files under ``path``. CSV columns are matched by position, ignoring header names.

    Missing, empty and malformed values become null without affecting the rest of the row.
    """
    format_options = SNAPSHOT_CSV if file_format == "csv" else {}
    reader = spark.read.options(
        **{"recursiveFileLookup": True, **format_options, **(options or {})}
    )
    return _load(reader, path, schema, file_format)


def stream_change_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "csv",
    options: Options | None = None,
    folder_columns: StructType | None = None,
) -> DataFrame:
    """Stream the files that arrive under ``path``, parsing values as :func:`read_snapshot` does.

    ``folder_columns`` are additional partition columns, read from ``column=value`` directories.
    """
    partition_fields = list(folder_columns or [])
    format_options = CHANGE_CSV if file_format == "csv" else {}
    reader = spark.readStream.options(
        recursiveFileLookup=not partition_fields, maxFileAge=MAX_FILE_AGE
    )
    reader = reader.options(**{**format_options, **(options or {})})
    return _load(reader, path, StructType([*schema, *partition_fields]), file_format)


def write_change_files(changes: DataFrame, path: str) -> None:
    """Write rows with an ``op`` column to a new directory, in the CSV format bronze tasks read."""
    changes.write.options(**CHANGE_CSV).options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    file_format: str,
) -> DataFrame:
    """Read with ``schema``, parsing CSV timestamps here since Spark takes any number as a year."""
    timestamp_fields = [
        field for field in schema if file_format == "csv" and field.dataType == _TIME
    ]
    raw_fields = [
        StructField(field.name, StringType()) if field in timestamp_fields else field
        for field in schema
    ]
    parsed_columns = {
        field.name: parse_value(col(quoted(field.name)), _TIME)
        for field in timestamp_fields
    }
    return reader.load(path, file_format, StructType(raw_fields)).withColumns(
        parsed_columns
    )

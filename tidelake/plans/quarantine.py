"""Split incoming CDC lines into valid typed rows and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tidelake.operators.validation import Schemas, get_valid_rows, validate_change_lines
from tidelake.session import cached, run_in_parallel

QUARANTINE_COLUMNS = (
    "line_seq",
    "table_name",
    "file_name",
    "reason",
    "bad_column",
    "line_text",
)


def quarantine_change_lines(
    lines: DataFrame, schemas: Schemas, output_dir: str
) -> DataFrame:
    """Write invalid lines to ``quarantine`` and valid ones to ``accepted/<table>`` in ``output_dir``.

    Every non-blank line goes to exactly one output. Bronze tasks can read the accepted directories
    as Parquet change files. Returns the written quarantine table.
    """
    spark = lines.sparkSession
    with cached(validate_change_lines(lines, schemas)) as validated_df:
        invalid_df = validated_df.filter(isnotnull("reason")).select(
            *QUARANTINE_COLUMNS
        )
        outputs = {"quarantine": invalid_df.hint("rebalance")}
        for table, schema in schemas.items():
            outputs[f"accepted/{table}"] = get_valid_rows(validated_df, table, schema)
        run_in_parallel(
            spark,
            lambda path: outputs[path].write.parquet(f"{output_dir}/{path}"),
            outputs,
        )
    return spark.read.schema(invalid_df.schema).parquet(f"{output_dir}/quarantine")

"""Validate incoming CSV lines against the declared schemas.

The readers are permissive and map values by position, so malformed files load without an error.
These checks take lines as rows of ``table_name``, ``file_name``, ``line_seq`` and ``line_text``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    nvl2,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StringType, StructType

from tidelake.functions.changes import OP
from tidelake.functions.columns import exclude_names
from tidelake.functions.csv_text import (
    ascii_lower,
    is_blank,
    split_csv_line,
    parse_value,
)
from tidelake.operators.joins import union_all

Schemas = Mapping[str, StructType]


def validate_headers(
    lines: DataFrame, schemas: Schemas, separator: str = ";"
) -> DataFrame:
    """Check header column names and order against the schema, returning a row per snapshot file."""
    is_non_blank = ~is_blank("line_text")
    files = lines.groupBy("table_name", "file_name").agg(
        min_by("line_text", when(is_non_blank, col("line_seq"))).alias("_header"),
        greatest(count_if(is_non_blank) - 1, lit(0)).alias("n_data_lines"),
    )

    def classify_header(schema: StructType) -> Column:
        column_names = [name.lower() for name in exclude_names(schema.names, [OP])]
        valid_headers = [column_names, [*column_names, OP]]
        return (
            when(isnull("_names"), "empty")
            .when(col("_names").isin(*map(lit, valid_headers)), "ok")
            .when(
                sort_array("_names").isin(*map(lit, map(sorted, valid_headers))),
                "reordered",
            )
            .otherwise("mismatch")
        )

    return files.withColumn(
        "_names", split_csv_line(ascii_lower("_header"), separator)
    ).select(
        "table_name",
        "file_name",
        _case_by_table(schemas, classify_header)
        .otherwise("unknown_table")
        .alias("status"),
        "n_data_lines",
    )


def validate_change_lines(
    lines: DataFrame, schemas: Schemas, separator: str = ","
) -> DataFrame:
    """Split non-blank lines into ``values``, setting ``reason`` and ``bad_column`` if invalid.

    The first column of each schema is treated as the key. Each table is validated in a separate
    plan branch because the combined generated code would be too large for the JVM to compile.
    """
    lines = lines.filter(~is_blank("line_text"))
    table_name = col("table_name")
    parsed = lines.withColumn("values", split_csv_line("line_text", separator))
    validated_dfs = [
        _validate_lines(parsed.filter(table_name == table), schema)
        for table, schema in schemas.items()
    ]
    unknown_table_df = lines.filter(~table_name.isin(*schemas)).withColumn(
        "reason", lit("unknown_table")
    )
    return union_all([*validated_dfs, unknown_table_df])


def get_valid_rows(
    validated_df: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Return the valid lines of ``table`` as typed rows."""
    valid_df = validated_df.filter(isnull("reason") & (col("table_name") == table))
    return valid_df.select(
        [
            parse_value(_value_at(i), field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
    )


def _validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    column_names = [name.lower() for name in schema.names]
    structural_error = (
        when(ascii_lower(_value_at(0)) == column_names[0], "header")
        .when(size("values") != len(column_names), "field_count")
        .when(_value_at(0) == "", "null_key")
        .when(~_value_at(column_names.index(OP)).isin("I", "U", "D"), "bad_op")
    )
    parse_errors = [
        when(
            (_value_at(i) != "") & parse_value(_value_at(i), field.dataType).isNull(),
            column_names[i],
        )
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    return (
        lines.withColumn("reason", structural_error)
        .withColumn(
            "bad_column", when(isnull("reason"), coalesce(*parse_errors, lit(None)))
        )
        .withColumn("reason", nvl2("bad_column", lit("bad_value"), "reason"))
    )


def _value_at(position: int) -> Column:
    return get("values", position)


def _case_by_table(
    schemas: Schemas, build_expr: Callable[[StructType], Column]
) -> Column:
    case_expr = when(lit(False), None)
    for table, schema in schemas.items():
        case_expr = case_expr.when(col("table_name") == table, build_expr(schema))
    return case_expr

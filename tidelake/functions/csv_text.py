"""CSV parsing and type casting, shared by the file readers and incoming file validation."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_extract_all,
    split,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

# Spark's casts accept padded numbers and parse "1000" as a year. Such values suggest
# misaligned columns, so validate the format before casting.
INTEGER_PATTERN = r"\A[+-]?\d+\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"


def is_blank(line: str) -> Column:
    return trim(line) == ""


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters cannot case-fold into an expected name."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_csv_line(line: str | Column, separator: str) -> Column:
    """Split a line into an array of fields, stripping quotes.

    Quoted fields may contain the separator.
    """
    escaped_sep = re.escape(separator)
    quoted_pattern = f'(?<=")[^"]*(?="{escaped_sep})'
    unquoted_pattern = f'(?<!")[^{escaped_sep}]*'
    field_pattern = f'"?({quoted_pattern}|{unquoted_pattern})"?{escaped_sep}'
    quote_aware_split = regexp_extract_all(
        concat(line, lit(separator)), lit(field_pattern)
    )
    return when(contains(line, lit('"')), quote_aware_split).otherwise(
        split(line, escaped_sep)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or malformed."""
    if isinstance(data_type, StringType):
        is_valid = text != ""
    elif isinstance(data_type, IntegralType):
        is_valid = text.rlike(INTEGER_PATTERN)
    elif isinstance(data_type, TimestampNTZType):
        is_valid = text.rlike(TIMESTAMP_PATTERN)
    else:
        return text.try_cast(data_type)
    return when(is_valid, text.try_cast(data_type))

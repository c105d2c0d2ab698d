"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps
around daylight saving transitions, so they are avoided here.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    to_date,
    trunc,
    year,
)


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(time_col: str) -> Column:
    parts = year(time_col), month(time_col), dayofmonth(time_col), hour(time_col)
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def month_start(time_col: str | Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time_col), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, truncated toward zero."""
    return (col(end_col) - col(start_col)).cast("bigint")


def time_bucket(time_col: Column, width: timedelta) -> Column:
    """Return the index of each timestamp's half-open tumbling window of the given width."""
    return call_function("div", time_col - timestamp_literal(datetime.min), lit(width))

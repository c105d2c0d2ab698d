"""Helpers for column names, which are case-insensitive throughout the package."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnNames = str | Sequence[str]


def as_column_names(names: ColumnNames) -> tuple[str, ...]:
    """Convert a column name or a sequence of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, ignoring case and preserving order."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*names: str) -> Column:
    """True where none of the columns is null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))

"""Run a SQL query against a DataFrame, such as a change feed, in place of its source table.

Spark parses the original query with only the table name replaced. The SQL is tokenized only to
locate that name and any WHERE clause that directly follows it.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidelake.errors import DefinitionError
from tidelake.functions.changes import CHANGE_FEED_METADATA, FEED_SEQ
from tidelake.functions.columns import (
    ColumnNames,
    all_not_null,
    as_column_names,
    quoted,
    exclude_names,
)
from tidelake.session import empty_dataframe

_IDENTIFIER_PATTERN = r"\w+|`(?:``|[^`])*`"
_TOKEN = re.compile(
    rf"""(?P<comment>--(?:\\\n|[^\r\n])*|/\*)
      | [rR]'[^']*' | [rR]"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*"
      | (?:(?:{_IDENTIFIER_PATTERN})\s*\.\s*)*(?P<name>{_IDENTIFIER_PATTERN})
      | \|> | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")
_UNSUPPORTED_CLAUSES = {
    "select",
    "join",
    "order",
    "sort",
    "cluster",
    "distribute",
    "window",
    "|>",
}
# Operators in an analyzed plan whose output for one row depends on other rows.
_CROSS_ROW_OPERATORS = re.compile(
    r"^[ :+|-]*(Aggregate|Window|Distinct|GlobalLimit|Offset|Sample|Union|Except|Intersect)\b",
    re.MULTILINE,
)


@dataclass(frozen=True)
class Projection:
    """A row-wise query, split into the SQL ``before`` and ``after`` its ``source`` table name.

    For a single SELECT from that table alone, ``alias`` is the table alias and ``condition`` is
    the WHERE predicate.
    """

    before: str
    source: str
    after: str
    alias: str | None = None
    condition: str | None = None

    @classmethod
    def over_one_of(cls, sql_text: str, tables: Collection[str]) -> "Projection":
        """Parse a query that reads exactly one of ``tables``, ignoring any catalog prefix."""
        table_names = {name.lower(): name for name in tables}
        tokens = list(_tokenize(sql_text))
        while tokens and tokens[-1][0] == ";":
            tokens.pop()
        words = [token[0].lower() for token in tokens]
        table_indices = [
            i
            for i, token in enumerate(tokens[1:], 1)
            if words[i - 1] in ("from", "join")
            and _normalize_identifier(token) in table_names
        ]
        if len(table_indices) != 1:
            raise DefinitionError(
                f"a query must select from one of {list(tables)}, once:\n{sql_text}"
            )
        table = tokens[table_indices[0]]
        end = tokens[-1].end()
        query = cls(
            sql_text[: table.start()],
            table_names[_normalize_identifier(table)],
            sql_text[table.end() : end],
        )

        where_index = words.index("where") if "where" in words else len(words)
        aliases = [
            tokens[i][0]
            for i in range(table_indices[0] + 1, where_index)
            if words[i] != "as"
        ]
        is_simple_select = words[
            0
        ] == "select" and not _UNSUPPORTED_CLAUSES.intersection(words[1:])
        if not is_simple_select or len(aliases) > 1:
            return query
        return replace(
            query,
            alias=aliases[0] if aliases else quoted(query.source),
            condition=(
                sql_text[tokens[where_index].end() : end] if "where" in words else None
            ),
        )

    @property
    def may_drop_rows(self) -> bool:
        return self.alias is None or self.condition is not None

    @property
    def is_plain(self) -> bool:
        """Whether the query is a plain column selection, which needs no row-wise plan check."""
        return not self.may_drop_rows and not re.search(
            r"(?i)\(|\bdistinct\b", self.before
        )

    def run(self, rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Run the query with ``rows`` in place of its source table.

        To pass through ``carry`` columns that the query does not select, it runs per row in a
        lateral subquery. Catalyst optimizes that to a plain projection if the subquery has no
        filter, so any ``condition`` is applied first.
        """
        column_names = map(
            quoted,
            exclude_names(rows.columns, [*carry, *CHANGE_FEED_METADATA, FEED_SEQ]),
        )
        select_list = ", ".join(f"_input.{name} AS {name}" for name in column_names)
        if not carry:
            sql_text = self._reading(f"SELECT {select_list} FROM {{rows}} _input")
            return rows.sparkSession.sql(sql_text, rows=rows)
        query, input_sql = self, "{rows}"
        if self.condition:
            query = replace(self, after=f" AS {self.alias}")
            input_sql = f"(SELECT * FROM {{rows}} AS {self.alias} WHERE {_escape_braces(self.condition)})"
        passthrough_cols = ", ".join(f"_input.{quoted(name)}" for name in carry)
        lateral_sql = query._reading(f"SELECT {select_list}")
        sql_text = f"SELECT _output.*, {passthrough_cols} FROM {input_sql} _input, LATERAL ({lateral_sql}) _output"
        return rows.sparkSession.sql(sql_text, rows=rows)

    def run_on_feed(self, feed: DataFrame) -> DataFrame:
        """Run the query on each row image in a change feed, appending its change metadata."""
        return self.run(feed, carry=CHANGE_FEED_METADATA)

    def require_row_wise(self, rows: DataFrame) -> None:
        """Raise ``DefinitionError`` if the query's output for a row depends on other rows."""
        spark = rows.sparkSession
        explain_sql = f"EXPLAIN EXTENDED {self._reading('SELECT * FROM {rows}')}"
        [[plans]] = spark.sql(
            explain_sql, rows=empty_dataframe(spark, rows.schema)
        ).collect()
        if match := _CROSS_ROW_OPERATORS.search(plans.partition("== Optimized")[0]):
            raise DefinitionError(
                f"the query on {self.source} is not row-wise: it has {match[1]}"
            )

    def _reading(self, subquery: str) -> str:
        """Build a ``spark.sql`` template with ``subquery`` in place of the source table."""
        table = f" (({subquery}) AS {quoted(self.source)})"
        return _escape_braces(self.before) + table + _escape_braces(self.after)


def _tokenize(sql_text: str) -> Iterator[re.Match]:
    """Yield string literals, qualified names and symbols, skipping (possibly nested) comments."""
    pos = 0
    while token := _TOKEN.search(sql_text, pos):
        pos, depth = token.end(), int(token[0] == "/*")
        while depth and (delimiter := _COMMENT_DELIMITER.search(sql_text, pos)):
            pos = delimiter.end()
            depth = depth + (1 if delimiter[0] == "/*" else -1)
        if not token["comment"]:
            yield token


def _normalize_identifier(token: re.Match) -> str:
    return (token["name"] or "").strip("`").lower()


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def find_key_collisions(
    rows: DataFrame, key: ColumnNames, bronze_key: str
) -> DataFrame:
    """Find non-null keys shared by multiple rows. ``rows`` must be unique on ``bronze_key``."""
    key = as_column_names(key)
    return (
        rows.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(
            count("*").alias("n_bronze_keys"),
            F.min(bronze_key).alias("first_bronze_key"),
            F.max(bronze_key).alias("last_bronze_key"),
        )
        .filter("n_bronze_keys > 1")
    )

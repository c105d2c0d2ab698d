"""Column names and expressions for the two change record formats.

A *change file* (CDC) row has an ``op``: the operation in the source database. A *change feed* row,
or row image, has a ``_change_type``: how a commit changed one row of the table.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

OP = "op"

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_FEED_METADATA = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)
# Change feeds from external systems also include a sequence number per row.
FEED_SEQ = "feed_seq"

# The values of the change type column.
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def has_known_op() -> Column:
    """True for inserts, updates and deletes. Matching is case- and whitespace-sensitive."""
    return expr(f"{OP} IN ('I', 'U', 'D')")


def op_precedence() -> Column:
    """Return a tie-breaker that ranks changes by operation: insert < update < delete."""
    return expr(f"CASE {OP} WHEN 'I' THEN 1 WHEN 'U' THEN 2 WHEN 'D' THEN 3 ELSE 0 END")


def adds_row() -> Column:
    """True for inserts and update post-images."""
    return expr(f"{CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}')")


def removes_row() -> Column:
    """True for deletes and update pre-images."""
    return expr(f"{CHANGE_TYPE} IN ('{DELETE}', '{PREIMAGE}')")


def row_count_delta() -> Column:
    """Return a change's effect on the table's row count: 1, -1, or 0 for an unknown type."""
    return when(adds_row(), 1).when(removes_row(), -1).otherwise(0).cast("bigint")

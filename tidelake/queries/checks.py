"""Data quality checks to run before a load or merge, catching what permissive ingestion accepts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tidelake.errors import KeyCollisionError
from tidelake.operators.feed import check_feed_integrity
from tidelake.operators.joins import union_all
from tidelake.operators.profile import profile_columns, find_key_violations
from tidelake.operators.validation import validate_headers
from tidelake.plans.quarantine import quarantine_change_lines
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    SOURCE_TABLES,
    Extracts,
    get_key_column,
    with_table_name,
)
from tidelake.session import new_shared_folder
from tidelake.sources.definitions import LOYALTY
from tidelake.streaming.silver import SilverTask

log = logging.getLogger(__name__)

_DECLARED_COLUMNS = "(VALUES {}) declared(table_name, names)".format(
    ", ".join(f"('{table}', {columns})" for table, columns in sql.FIELDS.items())
)


def snapshot_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot file's header against the schema used to read the file."""
    return validate_headers(
        Extracts(spark, data_dir).snapshot_lines(), LOYALTY.schemas()
    )


SNAPSHOT_HEADER_CHECK_SQL = f"""
    WITH files AS (
        SELECT table_name, file_name, count(*) FILTER (trim(line_text, ' ') <> '') AS n_lines,
               lower(arg_min(line_text, line_seq) FILTER (trim(line_text, ' ') <> '')) AS line_text
        FROM full_load_lines GROUP BY table_name, file_name),
    headers AS (SELECT *, {sql.split_line(";")} AS found FROM files)
    SELECT table_name, file_name,
           CASE WHEN names IS NULL THEN 'unknown_table'
                WHEN n_lines = 0 THEN 'empty'
                WHEN found IN (names, names || ['op']) THEN 'ok'
                WHEN list_sort(found) IN (list_sort(names), list_sort(names || ['op']))
                    THEN 'reordered'
                ELSE 'mismatch' END AS status,
           greatest(n_lines - 1, 0) AS n_data_lines
    FROM headers LEFT JOIN {_DECLARED_COLUMNS} USING (table_name)"""


def change_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid CDC lines as typed rows; quarantine and return the invalid lines."""
    lines_df = Extracts(spark, data_dir).change_lines()
    return quarantine_change_lines(
        lines_df, LOYALTY.schemas(), new_shared_folder(spark, "checked-lines")
    )


_FIRST_UNPARSEABLE_COLUMN = " ".join(
    f"""WHEN table_name = '{table}' AND v[{position}] <> ''
             AND ({sql.cast_field(f"v[{position}]", column)}) IS NULL THEN '{column}'"""
    for table, columns in sql.FIELDS.items()
    for position, column in enumerate(columns, 1)
)
CHANGE_LINE_QUARANTINE_SQL = f"""
    WITH lines AS (
        SELECT *, {sql.split_line(",")} AS v FROM cdc_lines WHERE trim(line_text, ' ') <> ''),
    judged AS (
        SELECT *, CASE {_FIRST_UNPARSEABLE_COLUMN} END AS unreadable,
               CASE WHEN names IS NULL THEN 'unknown_table'
                    WHEN lower(v[1]) = names[1] THEN 'header'
                    WHEN len(v) <> len(names) + 1 THEN 'field_count'
                    WHEN v[1] = '' THEN 'null_key'
                    WHEN v[-1] NOT IN ('I', 'U', 'D') THEN 'bad_op'
                    WHEN unreadable IS NOT NULL THEN 'bad_value' END AS reason
        FROM lines LEFT JOIN {_DECLARED_COLUMNS} USING (table_name))
    SELECT line_seq, table_name, file_name, reason,
           if(reason = 'bad_value', unreadable, NULL) AS bad_column, line_text
    FROM judged WHERE reason IS NOT NULL"""


def snapshot_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the three snapshots."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        with_table_name(
            find_key_violations(extracts.snapshot(table), get_key_column(table)), table
        )
        for table in SOURCE_TABLES
    )


SNAPSHOT_KEY_CHECK_SQL = "FROM " + sql.for_each_table(
    """SELECT '{table}' AS table_name, row_key,
              CASE WHEN row_key IS NULL THEN 'null_key'
                   WHEN n_variants = 1 THEN 'copies' ELSE 'conflict' END AS problem,
              n_rows, n_variants
       FROM (SELECT {key} AS row_key, count(*) AS n_rows, count(DISTINCT whole) AS n_variants
             FROM {table}_full whole GROUP BY row_key)
       WHERE row_key IS NULL OR n_rows > 1"""
)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, cardinality, range and skew for every column of the three snapshots."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        with_table_name(profile_columns(extracts.snapshot(table)), table)
        for table in SOURCE_TABLES
    )


def _profile_sql(table: str, column: str) -> str:
    numeric_expr, time_expr = column, "NULL"
    if column in sql.TEXT_FIELDS:
        numeric_expr = f"length({column})"
    elif column in sql.TIME_FIELDS:
        numeric_expr, time_expr = "NULL", column
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct,
               coalesce(max(n_alike), 0) AS top_count,
               min({numeric_expr})::BIGINT AS min_number, max({numeric_expr})::BIGINT AS max_number,
               min({time_expr}::TIMESTAMP) AS min_time, max({time_expr}::TIMESTAMP) AS max_time
        FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS n_alike
              FROM {table}_full)"""


SNAPSHOT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(table, column)
    for table, columns in sql.FIELDS.items()
    for column in columns
)


# Feeds to check, as reported name -> (source table, feed kind).
CHECKED_FEEDS = {table: (table, "feed") for table in SOURCE_TABLES} | {
    f"{CUSTOMERS}_relay": (CUSTOMERS, "relay")
}


def feed_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per change feed and commit, the row images that would corrupt downstream state."""
    extracts = Extracts(spark, data_dir)

    def check_feed(table: str, kind: str) -> DataFrame:
        return check_feed_integrity(
            extracts.feed(table, kind), get_key_column(table), LOYALTY.fields(table)
        )

    return union_all(
        with_table_name(check_feed(*feed), name) for name, feed in CHECKED_FEEDS.items()
    )


def _integrity_sql(feed_name: str, table: str, kind: str) -> str:
    return f"""(
        WITH RECURSIVE images AS (SELECT *, {sql.WEIGHT} AS weight FROM {table}_{kind}),
        steps AS (
            SELECT dense_rank() OVER (ORDER BY {sql.fields(table)}) AS row_no, _commit_version,
                   row_number() OVER (
                       PARTITION BY {sql.fields(table)} ORDER BY _commit_version) AS step,
                   count(*) FILTER (weight > 0) AS added, count(*) FILTER (weight < 0) AS removed
            FROM images GROUP BY {sql.fields(table)}, _commit_version),
        replay AS (
            SELECT row_no, step, _commit_version, added AS held, removed AS absent
            FROM steps WHERE step = 1
            UNION ALL
            SELECT s.row_no, s.step, s._commit_version,
                   greatest(held - removed, 0) + added, greatest(removed - held, 0)
            FROM replay r JOIN steps s ON s.row_no = r.row_no AND s.step = r.step + 1),
        unpaired AS (
            SELECT _commit_version, abs(sum(weight)) AS n FROM images
            WHERE _change_type LIKE 'update%' GROUP BY _commit_version, {sql.KEY[table]})
        SELECT '{feed_name}' AS table_name, *,
               (SELECT coalesce(sum(n), 0)::BIGINT FROM unpaired
                WHERE _commit_version = c._commit_version) AS n_unpaired,
               (SELECT sum(absent)::BIGINT FROM replay
                WHERE _commit_version = c._commit_version) AS n_removed_absent
        FROM (SELECT _commit_version, count(*) AS n_images,
                     count(*) FILTER (weight = 0) AS n_unknown_type
              FROM images GROUP BY _commit_version) c)"""


FEED_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    _integrity_sql(name, *feed) for name, feed in CHECKED_FEEDS.items()
)


def silver_key_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a silver merge on normalised customer IDs and return the collisions that block it."""
    extracts = Extracts(spark, data_dir)
    task = SilverTask("balances_by_tidy_id", bronze_key="idcliente", key="idcustomer")
    feed_df = extracts.feed(CUSTOMERS).filter(isnotnull("idcliente"))
    query = LOYALTY.query(task.table)
    table = task.target(extracts.new_lakehouse())
    table.create_if_absent(query.run(feed_df).schema)
    changes_df = task.project(query, feed_df)
    try:
        task.merge(table, changes_df)
    except KeyCollisionError as error:
        log.warning("silver is left unchanged: %s", error)
    return task.collisions(changes_df)


SILVER_KEY_COLLISION_CHECK_SQL = """
    SELECT translate(trim(idcliente, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS idcustomer,
           count(DISTINCT idcliente) AS n_bronze_keys,
           min(idcliente) AS first_bronze_key, max(idcliente) AS last_bronze_key
    FROM clientes_feed WHERE _change_type <> 'update_preimage'
    GROUP BY idcustomer HAVING n_bronze_keys > 1"""

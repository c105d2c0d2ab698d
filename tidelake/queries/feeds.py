"""Change feed queries: time travel, version diffs and audit trails."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidelake.functions.changes import CHANGE_FEED_METADATA
from tidelake.operators.feed import (
    get_column_changes,
    summarize_commits,
    get_snapshot_at_version,
    get_latest_images,
    compute_net_changes,
    version_at,
)
from tidelake.operators.joins import union_all
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    PRODUCT_LINES,
    SOURCE_TABLES,
    TRANSACTIONS,
    Extracts,
    get_key_column,
)
from tidelake.session import checkpoint_to_parquet, new_shared_folder
from tidelake.sources.definitions import LOYALTY
from tidelake.sources.file_formats import write_change_files

AS_OF = datetime(2025, 7, 25)
AUDITED_COLUMNS = [
    "flemail",
    "fltwitch",
    "flyoutube",
    "flbluesky",
    "flinstagram",
    "qtdepontos",
]


def latest_feed_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest change per transaction, ready for a downstream merge."""
    return get_latest_images(
        Extracts(spark, data_dir).feed(TRANSACTIONS), get_key_column(TRANSACTIONS)
    )


LATEST_FEED_CHANGE_PER_KEY_SQL = "FROM " + sql.greatest(
    "(FROM transacoes_feed WHERE _change_type <> 'update_preimage')",
    per="idtransacao",
    order=["_commit_timestamp", "_commit_version", "feed_seq"],
)


def feed_projection_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver customers query on the change feed, preserving each row's change metadata."""
    return LOYALTY.query("customers").run_on_feed(
        Extracts(spark, data_dir).feed(CUSTOMERS)
    )


FEED_PROJECTION_WITH_METADATA_SQL = f"""
    SELECT {sql.aliased_fields(CUSTOMERS)}, _change_type, _commit_version, _commit_timestamp
    FROM clientes_feed"""


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change counts and the resulting row count per commit of the three bronze tables."""
    extracts = Extracts(spark, data_dir)
    feeds_df = union_all(
        extracts.feed(table).select(
            lit(table).alias("table_name"), *CHANGE_FEED_METADATA
        )
        for table in SOURCE_TABLES
    )
    return summarize_commits(feeds_df, "table_name")


_COMMITS = """
    SELECT '{table}' AS table_name, _commit_version, max(_commit_timestamp) AS committed_at,
           count(*) FILTER (_change_type = 'insert') AS n_inserted,
           count(*) FILTER (_change_type = 'update_postimage') AS n_updated,
           count(*) FILTER (_change_type = 'delete') AS n_deleted
    FROM {table}_feed GROUP BY _commit_version"""
COMMIT_HISTORY_SQL = f"""
    SELECT *, (sum(n_inserted - n_deleted)
               OVER (PARTITION BY table_name ORDER BY _commit_version))::BIGINT AS n_rows_after
    FROM {sql.for_each_table(_COMMITS)}"""


def table_as_of_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconstruct bronze customers at the ``as_of`` timestamp from the change feed."""
    feed_df = Extracts(spark, data_dir).feed(CUSTOMERS)
    version = version_at(feed_df, as_of)
    snapshot_df = get_snapshot_at_version(feed_df, LOYALTY.fields(CUSTOMERS), version)
    return snapshot_df.withColumn("as_of_version", lit(version).cast("bigint"))


_VERSION = f"(SELECT max(_commit_version) FROM clientes_feed WHERE _commit_timestamp <= '{AS_OF}')"
TABLE_AS_OF_TIME_SQL = f"""
    SELECT *, {_VERSION} AS as_of_version
    FROM {sql.feed_contents(CUSTOMERS, f"_commit_version <= {_VERSION}")}"""


def version_diff_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diff between the initial and latest product line versions as change files."""
    feed_df = Extracts(spark, data_dir).feed(PRODUCT_LINES)
    fields = LOYALTY.fields(PRODUCT_LINES)
    changes_df = checkpoint_to_parquet(
        compute_net_changes(feed_df, get_key_column(PRODUCT_LINES), fields, since=0)
    )
    write_change_files(changes_df, new_shared_folder(spark, "change-files"))
    return changes_df


def _deduplicated_lines_sql(version_filter: str) -> str:
    lines_sql = f"(FROM {sql.feed_contents(PRODUCT_LINES, version_filter)} WHERE idtransacaoproduto NOTNULL)"
    return sql.greatest(lines_sql, "idtransacaoproduto", sql.FIELDS[PRODUCT_LINES])


VERSION_DIFF_TO_CHANGES_SQL = f"""
    WITH earlier AS {_deduplicated_lines_sql("_commit_version <= 0")},
         later AS {_deduplicated_lines_sql("true")}
    SELECT *, 'I' AS op FROM later ANTI JOIN earlier USING (idtransacaoproduto)
    UNION ALL
    SELECT *, 'D' FROM earlier ANTI JOIN later USING (idtransacaoproduto)
    UNION ALL
    SELECT *, 'U' FROM (FROM later EXCEPT FROM earlier)
    SEMI JOIN earlier USING (idtransacaoproduto)"""


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of customer channels and balances with old and new values per commit."""
    feed_df = Extracts(spark, data_dir).feed(CUSTOMERS)
    return get_column_changes(feed_df, get_key_column(CUSTOMERS), AUDITED_COLUMNS)


COLUMN_CHANGE_LOG_SQL = f"""
    WITH images AS {
        sql.greatest("clientes_feed", "idcliente, _commit_version, _change_type", ["feed_seq"])}
    FROM (
        SELECT idcliente, _commit_version, unnest({AUDITED_COLUMNS}) AS column_name,
               unnest([{", ".join(f"pre.{column}" for column in AUDITED_COLUMNS)}]) AS old_value,
               unnest([{", ".join(f"post.{column}" for column in AUDITED_COLUMNS)}]) AS new_value
        FROM images pre JOIN images post USING (idcliente, _commit_version)
        WHERE pre._change_type = 'update_preimage' AND post._change_type = 'update_postimage')
    WHERE old_value IS DISTINCT FROM new_value"""

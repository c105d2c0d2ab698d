"""Register stored tables in the session catalog so they can be queried with SQL.

A folder of tables is published as a namespace of the same name, and each table as a view of its
latest commit. Each view is backed by an external table with one partition per committed folder.
The namespace comment records the folder path, so any writer sharing the catalog can find and
update the view of the table it commits to.
"""

import hashlib

from pyspark.sql import SparkSession

from tidelake.errors import DefinitionError
from tidelake.functions.changes import CHANGE_TYPE, DELETE, INSERT, POSTIMAGE, PREIMAGE
from tidelake.functions.columns import quoted
from tidelake.tables.commits import DROP, MASK, ROW_ID, Commit, Folder, is_masked

_OWNER_PREFIX = "tidelake: "
_STORAGE_NAMESPACE = "tidelake_files"


def publish_folder(spark: SparkSession, folder: str) -> None:
    """Register ``folder`` as a namespace of the same name, replacing any previous registration."""
    parent, _, namespace = folder.rpartition("/")
    comment = _get_namespace_comment(spark, namespace)
    if comment is not None and not comment.startswith(_OWNER_PREFIX):
        raise DefinitionError(
            f"the namespace {namespace} already serves another purpose"
        )
    for name in (namespace, _STORAGE_NAMESPACE):
        location = _string_literal(f"{parent}/catalog/{name}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(name)} LOCATION {location}")
    if comment != _OWNER_PREFIX + folder:
        for view in spark.catalog.listTables(quoted(namespace)):
            if (view.description or "").startswith(_OWNER_PREFIX):
                spark.sql(f"DROP VIEW {quoted(namespace)}.{quoted(view.name)}")
        spark.sql(
            f"COMMENT ON NAMESPACE {quoted(namespace)} IS {_string_literal(_OWNER_PREFIX + folder)}"
        )


def register_commit_view(spark: SparkSession, root: str, commit: Commit) -> None:
    """Sync the view of the table at ``root`` with ``commit``, if its folder is published."""
    folder, _, table_name = root.rpartition("/")
    namespace = folder.rpartition("/")[2]
    if (
        not namespace.isidentifier()
        or _get_namespace_comment(spark, namespace) != _OWNER_PREFIX + folder
    ):
        return
    view_name = f"{quoted(namespace)}.{quoted(table_name)}"
    if commit.operation == DROP:
        spark.sql(f"DROP VIEW IF EXISTS {view_name}")
        return
    query = _current_rows_sql(_register_external_table(spark, root, commit), commit)
    if spark.catalog.tableExists(view_name):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {view_name} COMMENT {_string_literal(_OWNER_PREFIX + root)} AS {query}"
        )


def _get_namespace_comment(spark: SparkSession, namespace: str) -> str | None:
    if not spark.catalog.databaseExists(quoted(namespace)):
        return None
    return spark.catalog.getDatabase(quoted(namespace)).description or ""


def _register_external_table(spark: SparkSession, root: str, commit: Commit) -> str:
    """Register the commit's folders as partitions of an external table and return its name."""
    metadata_cols = [f"{column} BIGINT" for column in (*ROW_ID, MASK)]
    metadata_cols += [f"{CHANGE_TYPE} STRING", "_folder STRING"]
    layout = f"{root} {commit.load_id} {commit.schema_json} {metadata_cols}"
    table_name = (
        f"{_STORAGE_NAMESPACE}.files_{hashlib.sha256(layout.encode()).hexdigest()[:24]}"
    )
    partition_cols = ["_folder", *filter(None, [commit.folder_by])]
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({commit.schema.toDDL()}, {", ".join(metadata_cols)})
            USING parquet PARTITIONED BY ({", ".join(map(quoted, partition_cols))})
            LOCATION {_string_literal(root)}"""
    )
    partitions = []
    for folder in commit.folders + commit.masks:
        values = zip(
            partition_cols, [folder.path, folder.path.rpartition("=")[2]], strict=False
        )
        spec = ", ".join(
            f"{quoted(column)} = {_string_literal(value)}" for column, value in values
        )
        partitions.append(
            f"PARTITION ({spec}) LOCATION {_string_literal(f'{root}/{folder.path}')}"
        )
    if partitions:
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
    return table_name


def _current_rows_sql(external_table: str, commit: Commit) -> str:
    added_filter = f"{_folder_filter_sql(commit.pending)} AND {CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}')"
    removed_filter = f"{_folder_filter_sql(commit.removals)} AND {CHANGE_TYPE} IN ('{DELETE}', '{PREIMAGE}')"
    hint = ""
    join_clause = f"USING ({', '.join(ROW_ID)})"
    if commit.masks:
        removed_filter = _folder_filter_sql(commit.masks)
        hint = "/*+ BROADCAST(removed) */"
        join_clause = f"ON {is_masked('written', 'removed')}"
    return f"""
        SELECT {hint} {", ".join(f"written.{quoted(name)}" for name in commit.schema.names)}
        FROM (SELECT * FROM {external_table} WHERE {_folder_filter_sql(commit.base)} OR ({added_filter})) written
        LEFT ANTI JOIN (SELECT * FROM {external_table} WHERE {removed_filter}) removed
        {join_clause}"""


def _folder_filter_sql(folders: tuple[Folder, ...]) -> str:
    paths = ", ".join(_string_literal(folder.path) for folder in folders)
    return f"_folder IN ({paths})" if folders else "false"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

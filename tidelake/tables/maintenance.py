"""Table maintenance operations to run between ingestion runs."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tidelake.functions.changes import row_count_delta
from tidelake.functions.columns import ColumnNames, as_column_names, quoted
from tidelake.operators.feed import assign_change_types
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.multiset import count_differences
from tidelake.session import cached
from tidelake.tables.commits import ROW_ID, ROW_NO, Commit
from tidelake.tables.table import Table


class ExpiryResult(NamedTuple):
    """Unreferenced folders, either deleted (``freed``) or still in storage (``reclaimable``)."""

    freed: list[str]
    reclaimable: list[str]


def restore(table: Table, version: int, key: ColumnNames) -> Commit:
    """Restore an earlier version as a new commit that downstream consumers can apply.

    Only the row changes since that version are read, not the full table. Stream progress is
    preserved, so the batches that were rolled back are not ingested again.
    """
    head = table.head()
    changes_df = table.stored_changes(
        after=table.commit_at(version).version, through=head.version
    )
    net_changes_df = (
        changes_df.groupBy(*ROW_ID, *head.schema.names)
        .agg(F.sum(row_count_delta()).alias("_net"))
        .filter("_net <> 0")
    )
    return table.commit(
        head.successor("restore"),
        assign_change_types(net_changes_df, key, col("_net") < 0),
    )


def repair(table: Table, snapshot_df: DataFrame, key: ColumnNames) -> Commit:
    """Make the table match ``snapshot_df``, such as a fresh export, changing only mismatched keys.

    Unlike a full reload, this preserves history and stream progress, and downstream consumers
    receive the corrections as ordinary row changes.
    """
    head = table.head()
    key_cols = [quoted(name) for name in as_column_names(key)]
    stored_df = table.stored_rows(head)
    expected_df = snapshot_df.to(head.schema)
    diff_df = count_differences(
        {"_stored": stored_df, "_wanted": expected_df}, head.schema.names
    )
    combined_df = union_all([stored_df, expected_df])
    with cached(diff_df.select(*key_cols).distinct()) as mismatched_keys_df:
        with cached(
            lookup_join(
                combined_df, mismatched_keys_df, key, "left_semi", nulls_match=True
            )
        ) as affected_df:
            changes_df = assign_change_types(affected_df, key, entering=isnull(ROW_NO))
            return table.commit(head.successor("repair"), changes_df.hint("rebalance"))


def expire_versions(table: Table, keep: int = 1) -> ExpiryResult:
    """Expire all but the last ``keep`` versions and their row changes.

    Unreferenced folders are deleted only if this ``Table`` instance wrote them. Those from earlier
    runs, including failed attempts, are reported as reclaimable for storage-level cleanup.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    head = table.head()
    oldest_version = max(head.oldest_version, head.version - keep + 1)
    table.publish(replace(head.successor("expire"), oldest_version=oldest_version))
    retained_commits = table.history()
    referenced = {
        folder.path
        for commit in retained_commits
        for folder in commit.folders + commit.changes + commit.masks
    }
    unreferenced = _find_unreferenced_folders(
        table, "data", referenced
    ) + _find_unreferenced_folders(table, "changes", referenced)
    freed = [path for path in unreferenced if path.startswith(tuple(table.own_folders))]
    for path in freed:
        table.files.remove(f"{table.root}/{path}")
    return ExpiryResult(
        freed=[f"{table.root}/{path}" for path in freed],
        reclaimable=[
            f"{table.root}/{path}" for path in unreferenced if path not in freed
        ],
    )


def _find_unreferenced_folders(
    table: Table, parent: str, referenced: set[str]
) -> list[str]:
    referenced_parents = {path.rpartition("/")[0] for path in referenced}
    unreferenced = []
    for name in table.files.subfolders(f"{table.root}/{parent}"):
        path = f"{parent}/{name}"
        if path in referenced_parents:
            unreferenced += _find_unreferenced_folders(table, path, referenced)
        elif path not in referenced:
            unreferenced.append(path)
    return unreferenced

"""A versioned table with merge (upsert), time travel and a change data feed.

Keys are randomly distributed, so nearly every file of a large table contains a changed row and
copy-on-write would rewrite the whole table for each batch. The table therefore uses merge-on-read:
a merge writes only its change records. Downstream consumers read them as the change feed, and
readers apply them to the base rows with a single anti-join on row ID. Once enough changes have
accumulated, they are compacted into the base incrementally over several commits.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StructType

from tidelake.errors import DefinitionError, TableNotFoundError, VersionUnavailableError
from tidelake.files import FileStore
from tidelake.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    CHANGE_FEED_METADATA,
    INSERT,
    adds_row,
    removes_row,
)
from tidelake.functions.columns import as_column_names, quoted, exclude_names
from tidelake.operators.joins import lookup_join
from tidelake.operators.merge import MergeRules, row_changes
from tidelake.operators.pruning import bloom_anti_join, apply_bloom_filter
from tidelake.session import cached, empty_dataframe
from tidelake.tables import commits
from tidelake.tables.catalog import register_commit_view
from tidelake.tables.commits import (
    DROP,
    LOAD,
    MASK,
    MIRROR,
    ROW_ID,
    ROW_NO,
    ROW_VERSION,
    Commit,
    CommitLog,
    Folder,
    Progress,
    total_bytes,
    is_masked,
)

MIB = 1 << 20
FILE_BYTES = 64 * MIB
# Below this size, joining the whole table is cheaper than the extra jobs needed to prune it.
LARGE_TABLE_BYTES = 64 * MIB
# Spark launches a separate file listing job when reading more than 32 folders.
MAX_PENDING_FOLDERS = 24
# Approximate number of base folders, and of commits a compaction takes to rewrite them.
BASE_FOLDERS = 8
COMPACTION_STEPS = 4

_PART = "_part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A handle to the table stored under ``root``, which may not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileStore(spark, root)
        self.commits_folder = f"{self.root}/commits"
        self.log = CommitLog(self.files, self.commits_folder)
        # Folders created by this instance, which are the only ones it is allowed to delete.
        self.own_folders: list[str] = []

    def exists(self) -> bool:
        latest = self.log.latest()
        return latest is not None and latest.operation != DROP

    def head(self) -> Commit:
        """Return the commit for the current version."""
        latest = self.log.latest()
        if latest is None or latest.operation == DROP:
            raise TableNotFoundError(f"there is no table at {self.root}; load it first")
        return latest

    @property
    def version(self) -> int:
        return self.head().version

    @property
    def oldest_version(self) -> int:
        return self.head().oldest_version

    def commit_at(self, version: int | None) -> Commit:
        head = self.head()
        if version is None or version == head.version:
            return head
        if not head.oldest_version <= version < head.version:
            reason = (
                "has expired" if version < head.oldest_version else "does not exist yet"
            )
            raise VersionUnavailableError(
                f"version {version} of {self.root} {reason}; "
                f"versions {head.oldest_version} to {head.version} can be read"
            )
        return self.log.read(version)

    def history(self) -> list[Commit]:
        """Return the commits for all readable versions, oldest first."""
        head = self.head()
        return [*map(self.log.read, range(head.oldest_version, head.version)), head]

    def version_at(self, timestamp: datetime) -> int:
        """Return the table version as of ``timestamp``, a naive UTC datetime."""
        for commit in reversed(self.history()):
            if datetime.fromisoformat(commit.committed_at) <= timestamp:
                return commit.version
        raise VersionUnavailableError(
            f"no version of {self.root} from {timestamp} can be read"
        )

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot at ``version``, defaulting to the current version.

        If ``near`` is given, return only the rows that match it in a null-safe semi-join on its
        columns, which must be a subset of the table's. This does not shuffle a large table.
        """
        commit = self.commit_at(version)
        if near is None:
            return self.stored_rows(commit).drop(*ROW_ID)
        rows = self._candidates(commit, near).drop(*ROW_ID)
        return lookup_join(
            rows, near.distinct(), near.columns, "left_semi", nulls_match=True
        )

    def opening(self, version: int) -> DataFrame:
        """Return a version's rows as inserts, the initial snapshot for a new feed consumer."""
        commit = self.commit_at(version)
        return _with_commit_metadata(
            _as_inserts(self.stored_rows(commit).drop(*ROW_ID)), commit
        )

    def changes(
        self, after: int | None = None, through: int | None = None
    ) -> DataFrame:
        """Read a version range's change feed in the current schema (default: all retained)."""
        return self.stored_changes(after, through).drop(*ROW_ID)

    def stored_rows(self, commit: Commit) -> DataFrame:
        """Like :meth:`read`, but include the row IDs that later commits use to delete rows."""
        return self._without_removed(self._written_rows(commit), commit)

    def stored_changes(
        self, after: int | None = None, through: int | None = None
    ) -> DataFrame:
        """Like :meth:`changes`, but include row IDs."""
        head = self.head()
        end_commit = self.commit_at(through)
        start = head.oldest_version if after is None else after + 1
        history = [
            self.commit_at(version) for version in range(start, end_commit.version + 1)
        ]
        feed = self._scan_changes(
            head.schema, [folder for c in history for folder in c.changes]
        )
        if not history or history[0].operation != LOAD:
            return feed
        if after is not None:
            raise VersionUnavailableError(
                f"{self.root} was loaded anew after version {after}; rebuild what follows it"
            )
        initial_load = _with_commit_metadata(
            _as_inserts(self._scan_base(history[0])), history[0]
        )
        return feed.unionByName(initial_load, allowMissingColumns=True)

    def load(
        self,
        rows: DataFrame,
        folder_by: str | None = None,
        progress: Progress | None = None,
        mirror_of: str | None = None,
    ) -> Commit:
        """Create the table, or overwrite its rows, schema, history and stream progress.

        ``folder_by`` partitions the table by a date or integer column. Each commit then rewrites
        the affected partitions (copy-on-write) instead of leaving its changes pending.
        ``mirror_of`` identifies a load of a source table whose row IDs the rows retain.
        """
        commit = Commit.first(self.log.latest(), rows.drop(*ROW_ID).schema)
        if folder_by:
            folder_by = _resolve_partition_column(commit.schema, folder_by)
            rows = rows.hint("rebalance", folder_by)
        commit = replace(
            commit, folder_by=folder_by, progress=progress or {}, mirror_of=mirror_of
        )
        base = self._write_base(
            rows.withColumns(_new_row_id_columns(commit)), folder_by
        )
        return self.publish(commit.with_base(base))

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(Commit.first(self.log.latest(), schema))

    def merge(
        self, changes: DataFrame, rules: MergeRules, progress: Progress | None = None
    ) -> Commit:
        """Merge ``changes``, at most one per key, and record ``progress`` in the same commit."""
        head = self.head()
        commit = head.successor("merge", progress)
        if head.n_bytes < LARGE_TABLE_BYTES:
            cdc_df = row_changes(
                self.stored_rows(head), changes, rules, ROW_ID, fits_one_task=True
            )
            return self.commit(commit, cdc_df)
        with cached(changes):
            keys = changes.select(*map(quoted, as_column_names(rules.key)))
            join_keys = keys if rules.nulls_match else keys.dropna()
            # Pruning leaves tiny partitions, so rebalance them before they are read twice.
            with cached(
                self._candidates(head, join_keys).hint("rebalance")
            ) as candidates:
                # Both sides are roughly batch-sized, so a broadcast join would gain little.
                cdc_df = row_changes(candidates, changes.hint("merge"), rules, ROW_ID)
                return self.commit(commit, cdc_df)

    def append(self, rows: DataFrame, progress: Progress | None = None) -> Commit:
        """Append rows without checking them against existing rows."""
        new_rows = rows.selectExpr("*", *(f"BIGINT(NULL) AS {name}" for name in ROW_ID))
        return self.commit(
            self.head().successor("append", progress), _as_inserts(new_rows)
        )

    def add_columns(self, schema: StructType) -> Commit:
        """Evolve the schema without rewriting files. New columns are null for existing rows."""
        head = self.head()
        types = {field.name.lower(): field.dataType for field in schema}
        invalid = [
            old.name
            for old in head.schema
            if types.get(old.name.lower()) != old.dataType
        ]
        if invalid:
            raise DefinitionError(
                f"{self.root} must be loaded anew to drop or retype {invalid}"
            )
        if not exclude_names(schema.names, head.schema.names):
            return head
        commit = replace(
            head.successor("add_columns"), schema_json=schema.toNullable().json()
        )
        return self.publish(commit)

    def drop(self) -> Commit:
        """Mark the table as dropped without deleting its files or streaming checkpoints."""
        return self.publish(self.head().successor(DROP).with_base(()))

    def compact(self) -> Commit:
        """Compact the table into a few large files without emitting change records."""
        return self.publish(self._folded(self.head().successor("compact")))

    def commit(self, commit: Commit, cdc_df: DataFrame) -> Commit:
        """Write the change records for ``commit``, a successor of the head, and publish it.

        Records that remove a row carry its row ID; all others are assigned a new one.
        """
        if commit.mirror_of and commit.operation != MIRROR:
            raise DefinitionError(
                f"{self.root} mirrors another table; change that one instead"
            )
        cast_exprs = [
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in commit.schema
        ]
        cdc_df = cdc_df.selectExpr(*cast_exprs, *ROW_ID, CHANGE_TYPE)
        ids = {
            name: when(adds_row(), new_id).otherwise(col(name))
            for name, new_id in _new_row_id_columns(commit).items()
        }
        folders = self._write(
            _with_commit_metadata(cdc_df.withColumns(ids), commit), "changes"
        )
        commit = self._counted(
            replace(commit, changes=folders, pending=commit.pending + folders)
        )
        if commit.folder_by:
            return self.publish(self._folded_by_folder(commit))
        if commit.retiring or _needs_compaction(commit):
            compacted = self._partly_folded(commit)
            is_count_valid = (
                commit.n_removals is not None and compacted.removals == commit.removals
            )
            commit = compacted if is_count_valid else self._counted(compacted)
        if len(commit.pending) >= MAX_PENDING_FOLDERS:
            commit = self._packed(commit)
        return self.publish(commit)

    def publish(self, commit: Commit) -> Commit:
        """Make ``commit`` the current version and update the table's catalog view, if any."""
        self.log.publish(commit)
        register_commit_view(self.spark, self.root, commit)
        return commit

    def _written_rows(self, commit: Commit) -> DataFrame:
        """Return the base rows plus rows added by pending changes, without applying deletes."""
        if not commit.pending:
            return self._scan_base(commit)
        added = self._scan_changes(commit.schema, commit.pending).filter(adds_row())
        added = added.drop(*CHANGE_FEED_METADATA)
        return self._scan_base(commit).unionByName(added) if commit.base else added

    def _removed_ids(self, commit: Commit) -> DataFrame:
        cdc_df = self._scan_changes(StructType(), commit.removals)
        return cdc_df.filter(removes_row()).select(*ROW_ID)

    def _without_removed(
        self, rows: DataFrame, commit: Commit, narrowed: bool = False
    ) -> DataFrame:
        """Filter out deleted rows, shuffling ``rows`` only if they have already been pruned."""
        if not commit.removals:
            return rows
        if commit.masks and not narrowed:
            masks = self._scan(
                _with_row_id(StructType()).add(MASK, "long"), commit.masks
            )
            is_deleted = expr(is_masked("written", "masks"))
            return rows.alias("written").join(
                broadcast(masks.alias("masks")), is_deleted, "anti"
            )
        deleted_ids = self._removed_ids(commit)
        if narrowed:
            # Force a sort-merge join so that each merge does not rebroadcast all earlier deletes.
            deleted_ids = deleted_ids.hint("merge")
        elif commit.n_removals:
            return bloom_anti_join(rows, deleted_ids, commit.n_removals)
        return rows.join(deleted_ids, list(ROW_ID), "left_anti")

    def _candidates(self, commit: Commit, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys`` that is small enough to join."""
        if commit.n_bytes < LARGE_TABLE_BYTES:
            return self.stored_rows(commit)
        pruned_rows = apply_bloom_filter(self._written_rows(commit), keys)
        return self._without_removed(pruned_rows, commit, narrowed=True)

    def _counted(self, commit: Commit) -> Commit:
        """Count deleted rows and, if there are few, write bitmasks to save readers an extra job."""
        if commit.n_bytes < LARGE_TABLE_BYTES:
            return replace(commit, n_removals=None, masks=())
        deleted_ids = self._removed_ids(commit)
        commit = replace(commit, n_removals=deleted_ids.count(), masks=())
        if commit.removals and commit.has_few_removals:
            return replace(
                commit, masks=self._write(_build_removal_masks(deleted_ids), "changes")
            )
        return commit

    def _partly_folded(self, commit: Commit) -> Commit:
        """Run the next step of an incremental compaction.

        The first step moves added rows into the base. Each later step rewrites a subset of the
        stale base folders to purge deleted rows. After the last, the changes are no longer needed.
        """
        if not commit.retiring:
            added = self._rewritten(
                replace(commit, base=()), total_bytes(commit.pending), commit
            )
            base = commit.base + added
            n_stale = 0 if commit.n_removals == 0 else len(commit.base)
            commit = replace(commit, pending=(), retiring=commit.pending)
        else:
            step_bytes = total_bytes(commit.base) / COMPACTION_STEPS
            cum_sizes = accumulate(
                folder.n_bytes for folder in commit.base[: commit.n_stale - 1]
            )
            old = commit.base[: 1 + sum(size < step_bytes for size in cum_sizes)]
            new = self._rewritten(
                replace(commit, base=old, pending=()), total_bytes(old), commit
            )
            base = commit.base[len(old) :] + new
            n_stale = commit.n_stale - len(old)
        retiring = commit.retiring if n_stale else ()
        return replace(commit, base=base, n_stale=n_stale, retiring=retiring)

    def _rewritten(
        self, part: Commit, n_bytes: int, commit: Commit
    ) -> tuple[Folder, ...]:
        """Rewrite the rows in ``part`` to new base folders, applying the deletes in ``commit``."""
        rows = self._without_removed(self._written_rows(part), commit)
        n_folders = math.ceil(BASE_FOLDERS * n_bytes / commit.n_bytes)
        return self._write_base(
            _repartition_for_write(rows, math.ceil(n_bytes / FILE_BYTES)),
            None,
            n_folders,
        )

    def _folded(self, commit: Commit) -> Commit:
        """Compact all rows into a new base without increasing the file count."""
        rows = self.stored_rows(commit)
        n_files = math.ceil(commit.n_bytes / FILE_BYTES)
        if commit.folder_by:
            # Each boundary between table partitions adds one output file.
            n_ranges = max(1, min(n_files, commit.n_files - len(commit.base) + 1))
            rows = rows.repartitionByRange(n_ranges, commit.folder_by, *ROW_ID)
        else:
            rows = _repartition_for_write(rows, max(1, min(n_files, commit.n_files)))
        return commit.with_base(
            self._write_base(rows, commit.folder_by) if commit.n_files else ()
        )

    def _packed(self, commit: Commit) -> Commit:
        """Compact the small pending folders into one without rewriting the base.

        Compaction is size-tiered: a folder is combined only with smaller ones whose total size is
        at least its own, so each change record is rewritten a logarithmic number of times.
        """
        by_size = sorted(commit.pending, key=lambda folder: folder.n_bytes)
        sizes = [folder.n_bytes for folder in by_size]
        n = max(
            (i + 1 for i, size in enumerate(sizes) if size <= sum(sizes[:i])), default=2
        )
        cdc_df = self._scan_changes(commit.schema, by_size[:n])
        compacted = self._write(
            cdc_df.coalesce(math.ceil(sum(sizes[:n]) / FILE_BYTES)), "changes"
        )
        return replace(commit, pending=(*by_size[n:], *compacted))

    def _folded_by_folder(self, commit: Commit) -> Commit:
        """Rewrite only the partitions affected by inserts, updates or deletes."""
        column = commit.folder_by
        values = (
            self._scan_changes(commit.schema, commit.pending).select(column).distinct()
        )
        names = values.selectExpr(
            f"coalesce(STRING({quoted(column)}), '{_NULL_PARTITION}')"
        )
        affected = {f"{column}={row[0]}" for row in names.collect()}
        stale = tuple(
            part for part in commit.base if part.path.rpartition("/")[2] in affected
        )
        rows = self.stored_rows(replace(commit, base=stale)).hint("rebalance", column)
        unaffected = tuple(part for part in commit.base if part not in stale)
        return commit.with_base(unaffected + self._write_base(rows, column))

    def _write_base(
        self, rows: DataFrame, folder_by: str | None, n_folders: int = BASE_FOLDERS
    ) -> tuple[Folder, ...]:
        """Write base folders by ``folder_by``, or else by Spark partition ID to avoid a shuffle."""
        if folder_by:
            return self._write(rows, "data", folder_by)
        partitioned_rows = rows.withColumn(_PART, spark_partition_id() % n_folders)
        return self._write(partitioned_rows, "data", _PART)

    def _write(
        self, rows: DataFrame, subdir: str, folder_by: str | None = None
    ) -> tuple[Folder, ...]:
        """Write to a new folder, which is invisible to readers until a commit references it."""
        path = f"{subdir}/_write={uuid.uuid4().hex}"
        self.own_folders.append(path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{self.root}/{path}", partitionBy=folder_by)
        paths = [path]
        if folder_by:
            paths = [
                f"{path}/{name}"
                for name in self.files.subfolders(f"{self.root}/{path}")
            ]
        return tuple(
            Folder(path, *self.files.usage(f"{self.root}/{path}")) for path in paths
        )

    def _scan_base(self, commit: Commit) -> DataFrame:
        return self._scan(
            _with_row_id(commit.schema), commit.base, bool(commit.folder_by)
        )

    def _scan_changes(self, schema: StructType, folders: Sequence[Folder]) -> DataFrame:
        schema = (
            _with_row_id(schema).add(CHANGE_TYPE, "string").add(COMMIT_VERSION, "long")
        )
        return self._scan(schema.add(COMMIT_TIMESTAMP, "timestamp_ntz"), folders)

    def _scan(
        self,
        schema: StructType,
        folders: Sequence[Folder],
        is_partitioned: bool = False,
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.root}/{folder.path}" for folder in folders]
        if not is_partitioned:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        reader = self.spark.read.option("basePath", f"{self.root}/data")
        rows = reader.schema(StructType(list(schema)).add("_write", "string")).parquet(
            *paths
        )
        return rows.selectExpr(*map(quoted, schema.names))


def _resolve_partition_column(schema: StructType, name: str) -> str:
    for field in schema:
        is_supported_type = isinstance(field.dataType, DateType | IntegralType)
        if is_supported_type and field.name.lower() == name.lower():
            return field.name
    raise DefinitionError(f"folders need a date or integer column, not {name}")


def _with_row_id(schema: StructType) -> StructType:
    return StructType(list(schema)).add(ROW_VERSION, "long").add(ROW_NO, "long")


def _new_row_id_columns(commit: Commit) -> dict[str, Column]:
    """Build row ID columns, evaluated in the write task so retries cannot create duplicate IDs."""
    if commit.mirror_of:
        return {name: col(name) for name in ROW_ID}
    return {
        ROW_VERSION: expr(f"{commit.version}L"),
        ROW_NO: monotonically_increasing_id(),
    }


def _build_removal_masks(ids: DataFrame) -> DataFrame:
    bits = ids.selectExpr(
        ROW_VERSION,
        f"{ROW_NO} & -64 AS {ROW_NO}",
        f"shiftleft(1L, INT({ROW_NO} & 63)) AS {MASK}",
    )
    return bits.groupBy(*ROW_ID).agg(bit_or(MASK).alias(MASK))


def _repartition_for_write(rows: DataFrame, n_files: int) -> DataFrame:
    """Repartition joined rows evenly across the write tasks.

    Coalescing would reduce the parallelism of the upstream join: each write task would run it once
    for every input partition assigned to that task.
    """
    return rows.repartition(n_files, *ROW_ID)


def _as_inserts(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"'{INSERT}' AS {CHANGE_TYPE}")


def _with_commit_metadata(cdc_df: DataFrame, commit: Commit) -> DataFrame:
    return cdc_df.selectExpr(
        "*",
        f"{commit.version}L AS {COMMIT_VERSION}",
        f"TIMESTAMP_NTZ '{commit.committed_at}' AS {COMMIT_TIMESTAMP}",
    )


def _needs_compaction(commit: Commit) -> bool:
    """Check whether pending changes exceed the base size or deletes approach the broadcast limit.

    In both cases the changes must reach a fixed fraction of the base, which keeps the total write
    volume linear in the input size.
    """
    pending_bytes = total_bytes(commit.pending)
    base_bytes = total_bytes(commit.base)
    if (commit.n_removals or 0) > commits.MAX_BROADCAST_REMOVALS / 4:
        return pending_bytes > base_bytes / 16
    return pending_bytes > max(base_bytes, 4 * FILE_BYTES)

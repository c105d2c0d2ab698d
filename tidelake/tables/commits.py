"""The commit log: one small JSON file per table version, listing that version's Parquet folders."""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql.types import StructType

from tidelake.errors import ConcurrentWriteError
from tidelake.files import FileStore

log = logging.getLogger(__name__)

LOAD = "load"
DROP = "drop"
MIRROR = "mirror"

# A stored row is identified by the version that wrote it and its row number within that write.
ROW_VERSION, ROW_NO = ROW_ID = ("_row_version", "_row_no")
MAX_BROADCAST_REMOVALS = 4_000_000
# A deletion bitmask covers 64 consecutive rows and is keyed by the ID of the first row.
MASK = "_removal_mask"

# The last batch ID or upstream version applied to a table, keyed by input name.
Progress = Mapping[str, int]


class Folder(NamedTuple):
    """An immutable folder of Parquet files, with a path relative to the table root."""

    path: str
    n_files: int
    n_bytes: int


@dataclass(frozen=True)
class Commit:
    """One version of a table: its ``base`` rows with the ``pending`` row changes applied.

    ``changes`` holds only this commit's row changes. ``load_id`` is constant until the next full
    load. For a mirror, ``mirror_of`` is the load ID of the table whose row IDs it shares.

    ``retiring`` changes are being compacted into the base: it contains the rows they add, but its
    first ``n_stale`` folders still contain rows they remove. ``n_removals`` counts the rows that
    readers must exclude, and is tracked once the table is large. While that count is small,
    ``masks`` holds deletion bitmasks for those rows.
    """

    version: int
    operation: str
    committed_at: str
    load_id: str
    oldest_version: int
    schema_json: str
    folder_by: str | None = None
    mirror_of: str | None = None
    base: tuple[Folder, ...] = ()
    pending: tuple[Folder, ...] = ()
    changes: tuple[Folder, ...] = ()
    retiring: tuple[Folder, ...] = ()
    n_stale: int = 0
    n_removals: int | None = None
    masks: tuple[Folder, ...] = ()
    progress: Progress = field(default_factory=dict)

    @classmethod
    def first(cls, previous: "Commit | None", schema: StructType) -> "Commit":
        """Create an empty commit that starts a new history, numbered after ``previous`` if any."""
        version = previous.version + 1 if previous else 0
        return cls(
            version=version,
            operation=LOAD,
            committed_at=_next_commit_timestamp(previous),
            load_id=uuid.uuid4().hex,
            oldest_version=version,
            schema_json=schema.toNullable().json(),
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def removals(self) -> tuple[Folder, ...]:
        """The change folders that logically delete rows still present in storage."""
        return self.retiring + self.pending

    @property
    def has_few_removals(self) -> bool:
        return self.n_removals is not None and self.n_removals <= MAX_BROADCAST_REMOVALS

    @property
    def folders(self) -> tuple[Folder, ...]:
        return self.base + self.removals

    @property
    def n_files(self) -> int:
        return sum(folder.n_files for folder in self.folders)

    @property
    def n_bytes(self) -> int:
        return total_bytes(self.folders)

    def with_base(self, base: tuple[Folder, ...]) -> "Commit":
        """Return a copy of this commit with all rows in ``base`` and no uncompacted changes."""
        return replace(
            self,
            base=base,
            pending=(),
            retiring=(),
            n_stale=0,
            n_removals=None,
            masks=(),
        )

    def successor(self, operation: str, progress: Progress | None = None) -> "Commit":
        """Create the commit for the next version, initially with the same rows."""
        return replace(
            self,
            version=self.version + 1,
            operation=operation,
            committed_at=_next_commit_timestamp(self),
            changes=(),
            progress={**self.progress, **(progress or {})},
        )


def total_bytes(folders: Iterable[Folder]) -> int:
    return sum(folder.n_bytes for folder in folders)


def is_masked(rows: str, masks: str) -> str:
    """Build the SQL condition matching rows deleted by a bitmask, given both table aliases."""
    return f"""{rows}.{ROW_VERSION} = {masks}.{ROW_VERSION}
        AND ({rows}.{ROW_NO} & -64) = {masks}.{ROW_NO}
        AND getbit({masks}.{MASK}, INT({rows}.{ROW_NO} & 63)) = 1"""


def _next_commit_timestamp(previous: Commit | None) -> str:
    """Return the current UTC time, adjusted to keep commit timestamps strictly increasing."""
    now = datetime.now(UTC).replace(tzinfo=None)
    if previous:
        now = max(
            now,
            datetime.fromisoformat(previous.committed_at) + timedelta(microseconds=1),
        )
    return now.isoformat(timespec="microseconds")


class CommitLog:
    """The versioned commit records of a table. Supports one writer at a time."""

    def __init__(self, file_store: FileStore, folder: str):
        self.files = file_store
        self.folder = folder
        self._latest: Commit | None = None

    def latest(self) -> Commit | None:
        """Return the latest commit. Versions are contiguous, so probing avoids listing the log."""
        commit = self._latest
        version = commit.version if commit else -1
        stride = 1
        while stride:
            if self.files.exists(self._path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version >= 0 and (commit is None or commit.version != version):
            commit = self._latest = self.read(version)
        return commit

    def read(self, version: int) -> Commit:
        record = json.loads(self.files.read_text(self._path(version)))
        for field_name in ("base", "pending", "changes", "retiring", "masks"):
            record[field_name] = tuple(
                Folder(*folder) for folder in record.get(field_name, ())
            )
        return Commit(**record)

    def publish(self, commit: Commit) -> Commit:
        """Atomically publish a version's rows, row changes and progress."""
        try:
            self.files.publish_text(
                self._path(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another writer"
            ) from error
        log.info("%s: version %d, %s", self.folder, commit.version, commit.operation)
        self._latest = commit
        return commit

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

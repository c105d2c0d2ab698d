"""Row-level change feeds of upstream tables."""

import json
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidelake.files import FileStore
from tidelake.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    CHANGE_FEED_METADATA,
    FEED_SEQ,
    INSERT,
)
from tidelake.operators.feed import get_snapshot_at_version


class ChangeFeed(Protocol):
    """Interface for a change feed source, implemented by :class:`~tidelake.tables.table.Table`."""

    spark: SparkSession
    # Commit log directory: each commit adds a JSON file with a ``version`` field.
    commits_folder: str

    @property
    def version(self) -> int:
        """The latest committed version."""

    @property
    def oldest_version(self) -> int:
        """The earliest version that can still be read."""

    def read(self, version: int) -> DataFrame:
        """Return the snapshot at ``version``."""

    def opening(self, version: int) -> DataFrame:
        """Return the snapshot at ``version`` as insert change records."""

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the change records for versions in the range ``(after, through]``."""


class RecordedFeed:
    """A change feed backed by an export from an externally managed table.

    It starts at version 0, the initial load. Consumers see later versions once they are released.
    """

    oldest_version = 0

    def __init__(self, changes: DataFrame, fields: Sequence[str], commits_folder: str):
        self.spark = changes.sparkSession
        self.commits_folder = commits_folder
        self._images = changes.select(*fields, *CHANGE_FEED_METADATA, FEED_SEQ)
        self._fields = fields
        self._files = FileStore(self.spark, commits_folder)
        self.version = -1
        self.release(0)

    def unreleased(self) -> list[int]:
        """Return the unreleased versions in ascending order, one per upstream commit."""
        versions = self._images.select(COMMIT_VERSION).filter(
            col(COMMIT_VERSION) > self.version
        )
        return sorted(row[0] for row in versions.distinct().collect())

    def release(self, *versions: int) -> None:
        for version in versions:
            record = json.dumps({"version": version})
            self._files.publish_text(
                f"{self.commits_folder}/{version:012d}.json", record
            )
            self.version = version

    def read(self, version: int) -> DataFrame:
        if version == 0:
            return (
                self.opening(0).filter(col(CHANGE_TYPE) == INSERT).select(*self._fields)
            )
        return get_snapshot_at_version(self._images, self._fields, version)

    def opening(self, version: int) -> DataFrame:
        if version == 0:
            return self.changes(-1, 0)
        return self.read(version).selectExpr(
            "*",
            f"'{INSERT}' AS {CHANGE_TYPE}",
            f"{version}L AS {COMMIT_VERSION}",
            f"CAST(NULL AS TIMESTAMP_NTZ) AS {COMMIT_TIMESTAMP}",
        )

    def changes(self, after: int, through: int) -> DataFrame:
        return self._images.filter(col(COMMIT_VERSION).between(after + 1, through))

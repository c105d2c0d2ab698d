"""Expose a table's change feed as a streaming DataFrame for use with any transformation or sink."""

import uuid
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelake.files import FileStore
from tidelake.sources.file_formats import stream_change_files
from tidelake.streaming.runner import UPSTREAM, watch_commits
from tidelake.tables.table import Table


class Subscription:
    """One subscriber's copy of a table's change feed, stored under ``folder``.

    It starts with a snapshot of the table as inserts, followed by the changes of every later
    commit. The table's own files cannot be streamed because they are visible before they are
    committed. Committed changes are instead copied to an inbox, where each version range is
    published with a single rename. Only one subscription may use a folder at a time.
    """

    def __init__(self, table: Table, folder: str):
        self.table = table
        self.folder = folder.rstrip("/")
        self._inbox = f"{self.folder}/inbox"
        self._files = FileStore(table.spark, folder)
        self._refreshing = Lock()

    def stream(self) -> DataFrame:
        """Return a stream of the changes committed so far and those :meth:`refresh` adds later.

        A query that keeps its checkpoint sees each change once, even across restarts.
        """
        self.refresh()
        schema = self.table.changes(after=self.table.version).schema
        return stream_change_files(self.table.spark, self._inbox, schema, "parquet")

    def refresh(self) -> None:
        """Copy the changes committed since the last refresh to the inbox."""
        with self._refreshing:
            delivered_version = max(
                map(int, self._files.subfolders(self._inbox)), default=None
            )
            latest_version = self.table.version
            if delivered_version is None:
                self._deliver(self.table.opening(latest_version), latest_version)
            elif delivered_version < latest_version:
                self._deliver(
                    self.table.changes(delivered_version, latest_version),
                    latest_version,
                )

    def keep_refreshing(self, trigger_interval: str) -> StreamingQuery:
        """Poll for new commits at ``trigger_interval``, for a long-running subscriber."""
        feeds = {UPSTREAM: self.table}
        checkpoint_dir = f"{self.folder}/progress"
        return watch_commits(
            feeds,
            self.table,
            checkpoint_dir,
            lambda *_: self.refresh(),
            trigger_interval,
        )

    def _deliver(self, changes_df: DataFrame, version: int) -> None:
        staging_dir = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        changes_df.write.parquet(staging_dir)
        self._files.make_folder(self._inbox)
        self._files.move(staging_dir, f"{self._inbox}/{version:012d}")

"""Write streams to tables with exactly-once semantics.

Spark replays any micro-batch whose completion was not checkpointed. Each table commit therefore
records its input progress, and a replay skips the tables that have already applied the batch.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tidelake.errors import MissingCheckpointError
from tidelake.operators.joins import union_all
from tidelake.sources.feeds import ChangeFeed
from tidelake.tables.catalog import register_commit_view
from tidelake.tables.commits import Progress
from tidelake.tables.table import Table

# The progress key under which a table with a single upstream records that upstream's version.
UPSTREAM = "upstream"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. ``stream_id`` has the same lifetime as the stream's checkpoint."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> Progress:
        return {self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        return self.number > table.head().progress.get(self.stream_id, -1)

    def require_sole_stream_of(self, table: Table) -> None:
        """Raise if the checkpoint was reset, as a cumulative table would double-count its input."""
        progress = table.head().progress
        if progress and self.stream_id not in progress:
            raise MissingCheckpointError(
                f"the checkpoint that fed {table.root} is gone; rebuild it"
            )


def run_stream(
    stream_df: DataFrame,
    target: Table,
    checkpoint_dir: str,
    on_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process all available input with ``on_batch`` and stop, re-raising any callback error.

    With a ``trigger_interval``, such as ``"10 seconds"``, return the running query instead. Each
    load of ``target`` has its own checkpoint, so reloading it restarts the stream from scratch.
    """
    # A previous run may have stopped after committing but before updating the catalog.
    register_commit_view(target.spark, target.root, target.head())
    stream_id: Future[str] = Future()
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            on_batch(MicroBatch(batch_df, stream_id.result(), batch_id))
        except Exception as error:
            errors.append(error)
            raise

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_dir}/{target.head().load_id}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    stream_id.set_result(query.id)
    try:
        if not trigger_interval:
            query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    if errors:
        raise errors[0]
    return query


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all input that arrived before this call."""
    # The first call can return early if a trigger polled the source just before the input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def watch_commits(
    feeds: Mapping[str, ChangeFeed],
    target: Table,
    checkpoint_dir: str,
    on_commits: Callable[[str, Progress], None],
    trigger_interval: str | None = None,
    singly: bool = False,
) -> StreamingQuery:
    """Call ``on_commits`` with the stream ID and the latest version of each feed with new commits.

    With ``singly``, call it once per unprocessed commit, in order, skipping expired versions.

    The stream reads commit records rather than data files, so it never sees a partially written
    commit, and its checkpoint grows with the number of commits rather than the number of files.
    """
    commits_df = union_all(
        feed.spark.readStream.schema("version BIGINT")
        .json(feed.commits_folder)
        .withColumn("feed", lit(name))
        for name, feed in feeds.items()
    )

    def on_batch(batch: MicroBatch) -> None:
        pending_commits = sorted(batch.rows.collect())
        if not singly:
            on_commits(
                batch.stream_id, {name: version for version, name in pending_commits}
            )
            return
        for version, name in pending_commits:
            if version >= feeds[name].oldest_version:
                on_commits(batch.stream_id, {name: version})

    return run_stream(commits_df, target, checkpoint_dir, on_batch, trigger_interval)


def get_unapplied_images(
    feed: ChangeFeed, progress_key: str, end_version: int, table: Table
) -> DataFrame | None:
    """Return the changes in ``feed`` through ``end_version`` that ``table`` has not yet applied.

    The last applied version is looked up by ``progress_key``. Return the feed's initial snapshot if
    no version is recorded, or None if the table is up to date.
    """
    applied_version = table.head().progress.get(progress_key)
    if applied_version is None:
        return feed.opening(end_version)
    return (
        feed.changes(applied_version, end_version)
        if applied_version < end_version
        else None
    )


def follow_feed(
    feed: ChangeFeed,
    target: Table,
    checkpoint_dir: str,
    apply_changes: Callable[[DataFrame, Progress], object],
    trigger_interval: str | None = None,
    singly: bool = False,
) -> StreamingQuery:
    """Pass each feed change to ``apply_changes`` once, with the progress to commit to ``target``.

    The upstream version is stored in the target table, so losing the checkpoint is safe.
    """

    def on_commits(_: str, latest_versions: Progress) -> None:
        changes_df = get_unapplied_images(
            feed, UPSTREAM, latest_versions[UPSTREAM], target
        )
        if changes_df is not None:
            apply_changes(changes_df, latest_versions)

    return watch_commits(
        {UPSTREAM: feed}, target, checkpoint_dir, on_commits, trigger_interval, singly
    )

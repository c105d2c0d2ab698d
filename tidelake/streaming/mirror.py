"""Incrementally replicate a table through a row-wise query, without joining source and target.

Each mirrored row keeps the row ID of its source row. An upstream change record therefore identifies
exactly which row to add or remove, and applying a commit only requires projecting and writing its
changes. The mirror is never scanned, so the cost depends only on the size of the commit. Keys are
not used: null keys, duplicate keys and keys that are deleted and reinserted all match the upstream.
"""

from pyspark.sql.streaming import StreamingQuery

from tidelake.errors import DefinitionError
from tidelake.functions.changes import CHANGE_TYPE
from tidelake.operators.projection import Projection
from tidelake.sources.feeds import ChangeFeed
from tidelake.streaming.runner import UPSTREAM, watch_commits
from tidelake.tables.commits import MIRROR, ROW_ID, Commit, Progress
from tidelake.tables.table import Table


def maintain_mirror(
    upstream: ChangeFeed,
    query: Projection,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Replicate each new ``upstream`` commit through ``query`` as one commit to ``table``.

    The table is fully reloaded if it cannot sync incrementally: it does not exist or is not yet a
    mirror, the upstream has been reloaded, or unapplied row changes have expired.
    """
    if not isinstance(upstream, Table):
        raise DefinitionError(
            "a feed from another system has no row ids; merge it by key instead"
        )
    source_head = upstream.head()
    if not table.exists() or not _can_sync_incrementally(table.head(), source_head):
        snapshot_df = query.run(upstream.stored_rows(source_head), carry=ROW_ID)
        table.load(
            snapshot_df,
            progress={UPSTREAM: source_head.version},
            mirror_of=source_head.load_id,
        )

    def replicate_changes(_: str, latest_versions: Progress) -> None:
        head = table.head()
        if head.progress[UPSTREAM] < latest_versions[UPSTREAM]:
            changes_df = upstream.stored_changes(
                head.progress[UPSTREAM], latest_versions[UPSTREAM]
            )
            projected_df = query.run(changes_df, carry=[*ROW_ID, CHANGE_TYPE])
            table.commit(head.successor(MIRROR, latest_versions), projected_df)

    return watch_commits(
        {UPSTREAM: upstream},
        table,
        checkpoint_dir,
        replicate_changes,
        trigger_interval,
        singly=True,
    )


def _can_sync_incrementally(mirror_head: Commit, source_head: Commit) -> bool:
    if mirror_head.mirror_of != source_head.load_id:
        return False
    return mirror_head.progress[UPSTREAM] + 1 >= source_head.oldest_version

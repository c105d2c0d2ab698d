"""Silver: a query over a bronze table, kept current from that table's change feed."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidelake.errors import DefinitionError, KeyCollisionError
from tidelake.functions.changes import CHANGE_TYPE, DELETE, INSERT, removes_row
from tidelake.functions.columns import (
    ColumnNames,
    all_not_null,
    as_column_names,
    quoted,
)
from tidelake.lakehouse import Lakehouse
from tidelake.operators.feed import get_latest_images
from tidelake.operators.joins import union_all
from tidelake.operators.merge import feed_rules
from tidelake.operators.projection import Projection, find_key_collisions
from tidelake.sources.feeds import ChangeFeed
from tidelake.streaming.mirror import maintain_mirror
from tidelake.streaming.runner import UPSTREAM, get_unapplied_images, watch_commits
from tidelake.tables.commits import Progress
from tidelake.tables.table import Table

CREATED_FROM = "created_from"
BRONZE_KEY = "_bronze_key"
MAX_REPORTED_COLLISIONS = 3


class SilverMode(StrEnum):
    """How a silver table takes in the commits that are waiting for it."""

    # One merge of each key's last change. A key that was deleted and came back keeps its old row.
    MERGE = "merge"
    # One merge per commit, so that the result does not depend on how often the task runs.
    MERGE_EACH = "merge_each"
    # No merge and no use of keys: bronze's row changes are copied. See ``streaming.mirror``.
    MIRROR = "mirror"


@dataclass(frozen=True)
class SilverTask:
    """The ingestion of one silver table, whose query turns ``bronze_key`` into ``key``.

    A stream without progress opens with bronze's rows as inserts. They back-fill the keys that an
    existing table lacks. A table that was just created lacks none, and only gains one more row
    with a null key, as those never match; ``skip_opening`` spares it that. ``query_file`` names
    the query if it is not called like the table.
    """

    table: str
    bronze_key: ColumnNames
    key: ColumnNames
    mode: SilverMode = SilverMode.MERGE
    skip_opening: bool = False
    query_file: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in list(SilverMode):
            raise DefinitionError(
                f"the mode of {self.name} must be one of {', '.join(SilverMode)}"
            )

    @property
    def name(self) -> str:
        return f"silver_{self.table}"

    def target(self, lake: Lakehouse) -> Table:
        return lake.silver(self.table)

    def run(
        self,
        lake: Lakehouse,
        every: str | None = None,
        bronze: ChangeFeed | None = None,
    ) -> StreamingQuery:
        """Create the table if it is absent, then apply bronze's new commits to it.

        ``bronze`` defaults to the lakehouse table that the query reads. With ``every``, the task
        keeps running and looks for commits at that interval.
        """
        table = self.target(lake)
        progress_folder = lake.progress_folder(self.name)
        query = lake.definitions.query(self.query_file or self.table)
        bronze = bronze or lake.bronze(query.source)
        if not query.is_plain:
            query.require_row_wise(bronze.read(bronze.version))
        if self.mode == SilverMode.MIRROR:
            return maintain_mirror(bronze, query, table, progress_folder, every)
        if not table.exists():
            version = bronze.version
            table.load(
                query.run(bronze.read(version)), progress={CREATED_FROM: version}
            )

        def on_commits(stream_id: str, versions: Progress) -> None:
            progress = table.head().progress
            newest = versions[UPSTREAM]
            since = stream_id
            if list(progress) == [CREATED_FROM]:
                since = CREATED_FROM
                first = progress[CREATED_FROM]
                if not self.skip_opening:
                    opening = self._repeated(query, bronze.opening(first))
                    self.merge(table, opening, {stream_id: first})
            elif stream_id not in progress:
                newest = bronze.version
            if (
                images := get_unapplied_images(bronze, since, newest, table)
            ) is not None:
                self.merge(table, self.project(query, images), {stream_id: newest})

        singly = self.mode == SilverMode.MERGE_EACH
        return watch_commits(
            {UPSTREAM: bronze}, table, progress_folder, on_commits, every, singly
        )

    def project(self, query: Projection, images: DataFrame) -> DataFrame:
        """The last change of each bronze key, under silver names.

        Where the query leaves that change out but took a row that it replaced, it is a delete.
        """
        bronze_key = f"{_key_expression(self.bronze_key)} AS {BRONZE_KEY}"
        latest = get_latest_images(images, self.bronze_key).selectExpr("*", bronze_key)
        changes = query.run(latest, carry=[CHANGE_TYPE, BRONZE_KEY])
        if not query.may_drop_rows:
            return changes
        key = as_column_names(self.key)
        replaced = query.run(
            images.filter(removes_row()).selectExpr("*", bronze_key), [BRONZE_KEY]
        )
        replaced = replaced.filter(all_not_null(*key)).select(
            *map(quoted, key), BRONZE_KEY
        )
        left_out = replaced.distinct().join(
            changes.select(BRONZE_KEY), BRONZE_KEY, "left_anti"
        )
        return union_all([changes, left_out.withColumn(CHANGE_TYPE, lit(DELETE))])

    def collisions(self, changes: DataFrame) -> DataFrame:
        """The silver keys that several of the projected ``changes`` would write to."""
        return find_key_collisions(changes, self.key, BRONZE_KEY)

    def merge(
        self, table: Table, changes: DataFrame, progress: Progress | None = None
    ) -> None:
        """Merge projected changes, or refuse them all if any two share a silver key."""
        # Keys can collide only if the query alters one. Where it merely renames them, Catalyst
        # sees that this filter is false, and the check costs no job.
        altered = changes.filter(
            f"xxhash64({_key_expression(self.key)}) <> xxhash64({BRONZE_KEY})"
        )
        if not altered.isEmpty() and (
            found := self.collisions(changes).take(MAX_REPORTED_COLLISIONS)
        ):
            raise KeyCollisionError(
                f"{self.name} maps several bronze keys to one: {found}"
            )
        table.merge(changes, feed_rules(self.key), progress)

    def _repeated(self, query: Projection, opening: DataFrame) -> DataFrame:
        """The changes of an opening that can still affect a table made from the same rows."""
        changes = self.project(query, opening)
        if opening.filter(col(CHANGE_TYPE) != INSERT).isEmpty():
            return changes.filter(~all_not_null(*as_column_names(self.key)))
        return changes


def _key_expression(key: ColumnNames) -> str:
    """A key as a single SQL value, which does not depend on what its columns are called."""
    names = [quoted(name) for name in as_column_names(key)]
    parts = ", ".join(f"{name} AS part_{place}" for place, name in enumerate(names, 1))
    return names[0] if len(names) == 1 else f"struct({parts})"

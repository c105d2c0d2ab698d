"""Inject failures around a task's commit to test recovery on real data."""

from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum

from tidelake.errors import TidelakeError
from tidelake.tables.commits import Commit, CommitLog
from tidelake.tables.table import Table


class FailurePoint(Enum):
    BEFORE_COMMIT = "with a batch's files written, but not committed"
    AFTER_COMMIT = "with a batch committed, but not recorded by its stream"


class InjectedFailure(TidelakeError):
    """Raised to simulate a task failure during a recovery drill."""


@contextmanager
def stopping(table: Table, point: FailurePoint) -> Iterator[None]:
    """Fail the first merge into ``table`` at ``point``, exiting the block without an error."""
    original_log = table.log
    table.log = failing_log = _FaultInjectingLog(original_log, point)
    try:
        yield
    except InjectedFailure:
        pass
    finally:
        table.log = original_log
    if not failing_log.has_stopped:
        raise TidelakeError(
            f"nothing was merged into {table.root}, so the drill proved nothing"
        )


class _FaultInjectingLog(CommitLog):
    def __init__(self, log: CommitLog, point: FailurePoint):
        super().__init__(log.files, log.folder)
        self.point = point
        self.has_stopped = False

    def publish(self, commit: Commit) -> Commit:
        if not commit.changes:
            return super().publish(commit)
        if self.point is FailurePoint.AFTER_COMMIT:
            super().publish(commit)
        self.has_stopped = True
        raise InjectedFailure(f"stopped on purpose {self.point.value}")

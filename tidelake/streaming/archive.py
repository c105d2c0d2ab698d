"""Append-only streaming sinks, with or without deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.columns import ColumnNames
from tidelake.operators.latest import OrderColumns, earliest_per_key
from tidelake.operators.merge import insert_only_rules
from tidelake.streaming.runner import MicroBatch, run_stream
from tidelake.tables.table import Table


def archive_stream(
    stream: DataFrame, table: Table, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append every row of ``stream`` to ``table`` exactly once."""
    table.create_if_absent(stream.schema)

    def append_batch(batch: MicroBatch) -> None:
        batch.require_sole_stream_of(table)
        if batch.is_new_to(table):
            table.append(batch.rows, batch.progress)

    return run_stream(stream, table, checkpoint_dir, append_batch, every)


def deduplicate_stream(
    stream: DataFrame,
    dedup_keys: ColumnNames,
    order_by: OrderColumns,
    table: Table,
    checkpoint_dir: str,
    after_batch: Callable[[], None] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first row, by ``order_by``, for each ``dedup_keys`` value not yet in ``table``.

    The target table serves as the deduplication state. A state store would either grow without
    bound or evict keys behind a watermark and let late duplicates through.
    """
    table.create_if_absent(stream.schema)

    def append_new_rows(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            deduplicated_df = earliest_per_key(batch.rows, dedup_keys, order_by)
            table.merge(deduplicated_df, insert_only_rules(dedup_keys), batch.progress)
        if after_batch:
            after_batch()

    return run_stream(stream, table, checkpoint_dir, append_new_rows, every)

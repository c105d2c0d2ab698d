"""Running aggregates and as-of joins for skewed groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tidelake.functions.columns import all_not_null, exclude_names
from tidelake.operators.joins import lookup_join, union_all
from tidelake.session import force_executor_evaluation, get_shuffle_partitions

# Slice boundaries are sampled keys. A group is hot once it would fill about half a partition.
SAMPLES_PER_PARTITION, HOT_FROM_SAMPLES = 16, 8
MAX_BOUNDARIES = 1 << 16

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running total that treats nulls as zero."""
    zero = lit(0)
    return RunningAggregate(
        coalesce(value, zero), F.sum, lambda acc, x: coalesce(acc, zero) + x
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    like: DataFrame | None = None,
) -> DataFrame:
    """Set ``columns`` to running aggregates per group, up to and including the current row.

    A plain window would process a whole group in one task. To avoid this skew, hot groups are
    range-partitioned into slices. The window runs within each slice, and its results are combined
    with the totals of the preceding slices. Rows are shuffled once and never materialized. Rows
    with a null group key form one group.

    Slice boundaries are sampled and do not affect the result. If ``df`` is expensive to compute,
    pass a cheaper DataFrame to sample as ``like``, with similar group and order values.
    """
    is_hot, slice_id = _build_slice_columns(
        (df if like is None else like).select(group, *order)
    )
    sliced = force_executor_evaluation(df).withColumn("_slice", when(is_hot, slice_id))
    window = Window.partitionBy(group, "_slice").orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial_aggs = sliced.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in columns.items()}
    )
    # The broadcast has one row per boundary, plus one per hot group.
    preceding_aggs = broadcast(
        _aggregate_preceding_slices(sliced.filter(is_hot), group, columns)
    )
    combined_cols = {
        name: agg.combine(col("_carried")[name], col(name))
        for name, agg in columns.items()
    }
    joined = lookup_join(
        partial_aggs, preceding_aggs, [group, "_slice"], nulls_match=True
    )
    return joined.withColumns(combined_cols).drop("_slice", "_carried")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_order: Sequence[str],
) -> DataFrame:
    """Add a ``state`` struct to each event with its key's latest state as of the event time.

    ``state_order`` is the state timestamp column followed by any tie-breakers. The time bound is
    inclusive, and null keys and timestamps never match. Events and states are unioned into one
    timeline to avoid a many-to-many join.
    """
    state = struct(*state_order, *exclude_names(states.columns, [key, *state_order]))
    timeline = union_all(
        [
            events.withColumns({"_time": col(event_time), "_is_event": lit(True)}),
            states.filter(all_not_null(key, state_order[0])).select(
                key,
                col(state_order[0]).alias("_time"),
                lit(False).alias("_is_event"),
                state.alias("state"),
            ),
        ]
    )
    # Salt with a hash so that rows with the same key and timestamp can be split across slices.
    timeline = timeline.withColumn("_spread", F.hash(*timeline.columns))
    latest_state = {"state": running_max(col("state"))}
    forward_filled = with_running_aggregates(
        timeline, key, ["_time", "_is_event", "_spread"], latest_state
    )
    return forward_filled.filter("_is_event").select(*events.columns, "state")


def _build_slice_columns(keys: DataFrame) -> tuple[Column, Column]:
    """Return a hot-group flag and a slice ID: the number of boundaries at or before a row's key.

    ``keys`` holds the group column followed by the order columns. Boundaries are embedded in the
    plan as literals, so all plan branches and task retries assign the same slices.
    """
    key = struct(*keys.columns)
    group_hash = xxhash64(keys.columns[0])
    n_samples = min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(keys.sparkSession),
        MAX_BOUNDARIES // 2,
    )
    sample = keys.sample(n_samples / max(n_samples, keys.count()), seed=0).limit(
        MAX_BOUNDARIES
    )
    hot_groups, boundaries_json = (
        sample.groupBy(group_hash.alias("group"))
        .agg(collect_list(key).alias("drawn"))
        .filter(size("drawn") >= HOT_FROM_SAMPLES)
        .agg(
            collect_list("group"),
            to_json(flatten(collect_list("drawn")), _TIMESTAMP_FORMAT_OPTIONS),
        )
        .first()
    )
    boundaries = sort_array(
        from_json(
            lit(boundaries_json), ArrayType(keys.schema), _TIMESTAMP_FORMAT_OPTIONS
        )
    )

    def advance_binary_search(offset: Column, step: Column) -> Column:
        return when(get(boundaries, offset + step - 1) <= key, offset + step).otherwise(
            offset
        )

    steps = [1 << power for power in range(n_samples.bit_length(), -1, -1)]
    return group_hash.isin(hot_groups), F.aggregate(
        lit(steps), lit(0), advance_binary_search
    )


def _aggregate_preceding_slices(
    hot_df: DataFrame, group: str, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice, aggregate the rows in all preceding slices of the same group."""
    slice_totals = hot_df.groupBy(group, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    window = (
        Window.partitionBy(group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = (
        agg.aggregate(col(name)).over(window).alias(name)
        for name, agg in columns.items()
    )
    return slice_totals.select(
        group, "_slice", struct(*preceding_aggs).alias("_carried")
    )

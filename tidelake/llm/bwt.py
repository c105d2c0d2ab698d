"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Every string ends in a sentinel that sorts before all bytes. Row ``r`` of a BWT corresponds to the
``r``-th smallest suffix in the collection and stores the preceding symbol. Equal suffixes are
ordered by string index.

Merging BWTs means computing how their rows interleave. Rows are first bucketed by their leading
symbols. Each pass then splits the intervals of tied rows by the intervals of their successors
(Holt and McMillan, 2014), skipping rows that are already resolved (Egidi and Manzini, 2017). The
successor distance doubles on each pass (prefix doubling). The rows of each BWT are already sorted,
so a pass only merges sorted runs. Rows still tied at a given depth share a prefix of that length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidelake.llm.arrays import counts_to_offsets, run_start_mask, unpack_binary

_SENTINEL = 0
_KEY_BITS = 62


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each suffix, and the whole-string rows, which have no preceding byte."""

    preceding: np.ndarray
    whole_rows: np.ndarray


class Interleave(NamedTuple):
    """The merged position of each input row, with the input BWTs concatenated in order.

    ``intervals`` holds the first merged row with the same prefix. A row's suffix is the last
    ``lengths`` bytes of the string at index ``owners``; strings are indexed across all BWTs.
    """

    intervals: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def transform(strings: pa.Array) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by sorting its suffixes."""
    data, offsets = unpack_binary(strings)
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _SENTINEL)
    positions = np.arange(len(symbols), dtype=np.int32)
    depth = 1 << int(np.diff(offsets).max()).bit_length()
    intervals = _prefix_intervals(
        symbols, positions + (symbols != _SENTINEL), depth, "quicksort"
    )
    suffix_array = np.sort((intervals.astype(np.int64) << 32) | positions) & 0xFFFFFFFF
    last_column = symbols.take(suffix_array - 1)
    return BurrowsWheelerTransform(
        (last_column - 1).astype(np.uint8), np.flatnonzero(last_column == _SENTINEL)
    )


def merge_transforms(
    transforms: Sequence[BurrowsWheelerTransform], depth: int
) -> Interleave:
    """Merge BWTs, comparing only the first ``depth`` bytes of each suffix."""
    offsets = counts_to_offsets([len(bwt.preceding) for bwt in transforms]).tolist()
    first_symbols, successors = [], []
    for offset, bwt in zip(offsets, transforms, strict=False):
        last_column = bwt.preceding.astype(np.uint16) + 1
        last_column[bwt.whole_rows] = _SENTINEL
        # LF mapping: occurrences of a symbol have the same order in the first and last columns.
        order = np.argsort(last_column, kind="stable")
        first_symbols.append(last_column[order])
        successors.append(order.astype(np.int32) + offset)
    first_symbols = np.concatenate(first_symbols)
    successors = np.concatenate(successors)
    string_ids, lengths = _locate_suffixes(first_symbols, successors)
    sentinel_rows = np.flatnonzero(first_symbols == _SENTINEL)
    successors[sentinel_rows] = sentinel_rows
    return Interleave(
        _prefix_intervals(first_symbols, successors, depth, "stable"),
        string_ids,
        lengths,
    )


def _locate_suffixes(first_symbols: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Find each row's string index and suffix length by walking backwards from the sentinels."""
    predecessors = np.empty_like(successors)
    predecessors[successors] = np.arange(len(successors), dtype=np.int32)
    string_ids, lengths = locations = np.empty((2, len(first_symbols)), np.int32)
    rows = np.flatnonzero(first_symbols == _SENTINEL)
    active_ids, length = np.arange(len(rows)), 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        rows = predecessors[rows]
        is_active = first_symbols[rows] != _SENTINEL
        rows = rows[is_active]
        active_ids = active_ids[is_active]
        length = length + 1
    return locations


def _prefix_intervals(
    first_symbols: np.ndarray, successors: np.ndarray, depth: int, sort_kind: str
) -> np.ndarray:
    """Count the suffixes smaller than each suffix, comparing the first ``depth`` symbols.

    A sentinel is its own successor. A ``sort_kind`` of "stable" merges already sorted runs.
    """
    codes = np.cumsum(np.bincount(first_symbols) > 0) - 1
    keys = codes.take(first_symbols)
    bits = max(1, int(codes[-1]).bit_length())
    jumps = _iter_doubling_successors(successors, depth)
    while 2 * bits <= _KEY_BITS and (jump := next(jumps, None)) is not None:
        keys = (keys << bits) | keys.take(jump)
        bits = 2 * bits
    rows = np.arange(len(keys), dtype=np.int32)
    intervals = np.zeros(len(keys), np.int32)
    rows = _split_intervals(intervals, rows, keys, sort_kind)
    while len(rows) and (jump := next(jumps, None)) is not None:
        keys = (intervals.take(rows).astype(np.int64) << 32) | intervals.take(
            jump.take(rows)
        )
        rows = _split_intervals(intervals, rows, keys, sort_kind)
    return intervals


def _iter_doubling_successors(
    successors: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield successors at distances 1, 2, 4, ..., then at any distance left to reach ``depth``."""
    remainder = depth - (1 << (depth.bit_length() - 1))
    final_jump = None
    for power in range(depth.bit_length() - 1):
        if power:
            successors = successors.take(successors)
        yield successors
        if remainder >> power & 1:
            final_jump = (
                successors if final_jump is None else successors.take(final_jump)
            )
    if final_jump is not None:
        yield final_jump


def _split_intervals(
    intervals: np.ndarray, rows: np.ndarray, keys: np.ndarray, sort_kind: str
) -> np.ndarray:
    """Split the intervals of ``rows`` in place by ``keys`` and return the rows still tied."""
    order = np.argsort(keys, kind=sort_kind)
    sorted_rows = rows.take(order)
    positions = np.arange(len(rows), dtype=np.int32)
    old_intervals = intervals.take(sorted_rows)
    is_run_start = run_start_mask(keys.take(order))
    new_starts = np.maximum.accumulate(positions * is_run_start)
    old_starts = np.maximum.accumulate(positions * run_start_mask(old_intervals))
    intervals[sorted_rows] = old_intervals + new_starts - old_starts
    is_tied = np.empty(len(rows), bool)
    is_tied[order] = ~(is_run_start & np.append(is_run_start[1:], True))
    return rows[is_tied]

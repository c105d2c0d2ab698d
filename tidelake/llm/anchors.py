"""Split texts into segments so that identical byte windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash among its fixed-length substrings. It depends
only on the window's contents. A segment is a run of consecutive windows that share an anchor,
so two windows can be equal only if their segments have the same anchor.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidelake.llm.arrays import (
    expand_runs,
    build_list_array,
    run_start_mask,
    splitmix64,
    unpack_binary,
)

# Process texts in chunks so that a position and a hash can be packed into one 64-bit word.
_POSITION_BITS = 16
MAX_CHUNK_BYTES = 1 << _POSITION_BITS

_SEGMENT_FIELDS = ["offset", "n_bytes", "anchor", "n_anchors"]


def split_into_segments(
    data: Column | str, window_bytes: int, anchor_bytes: int
) -> Column:
    """Split binary ``data`` into segments of at most ``window_bytes`` windows each.

    Each segment has a zero-based ``offset``, ``n_bytes`` and ``anchor``. ``n_anchors`` is 2 if the
    anchor's position changes within the run, which always happens when the run contains a
    duplicate window, and 1 otherwise.
    """

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: long' for name in _SEGMENT_FIELDS)}>>"
    )
    def segment_texts(texts: pa.Array) -> pa.Array:
        values, offsets = unpack_binary(texts)
        stride = MAX_CHUNK_BYTES - window_bytes + 1
        text_indices, chunk_indices = expand_runs(
            np.maximum(0, (np.diff(offsets) - window_bytes) // stride + 1)
        )
        counts = np.zeros(len(texts), np.int64)
        segments = [np.empty((len(_SEGMENT_FIELDS), 0), np.int64)]
        for text_index, chunk_offset in zip(
            text_indices.tolist(), (chunk_indices * stride).tolist(), strict=True
        ):
            chunk = values[
                offsets[text_index] + chunk_offset : offsets[text_index + 1]
            ][:MAX_CHUNK_BYTES]
            segments.append(
                _compute_segments(chunk, chunk_offset, window_bytes, anchor_bytes)
            )
            counts[text_index] += segments[-1].shape[1]
        return build_list_array(
            counts,
            pa.StructArray.from_arrays(list(np.hstack(segments)), _SEGMENT_FIELDS),
        )

    return segment_texts(data)


def _compute_segments(
    data: np.ndarray, chunk_offset: int, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    hashes = splitmix64(
        _sliding_reduce(data.astype(np.uint64), anchor_bytes, _combine_hashes)
    )
    keys = (hashes << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_reduce(keys, window_bytes - anchor_bytes + 1, np.minimum)
    anchors = (min_keys >> _POSITION_BITS).view(np.int64)
    starts = np.flatnonzero(run_start_mask(anchors))
    ends = np.append(starts[1:], len(anchors))
    n_anchors = 1 + (min_keys[starts] != min_keys[ends - 1])
    if (ends - starts).max() > window_bytes:
        run_indices, split_indices = expand_runs(-((starts - ends) // window_bytes))
        starts = starts[run_indices] + split_indices * window_bytes
        n_anchors = n_anchors[run_indices]
        ends = np.minimum(ends[run_indices], starts + window_bytes)
    return np.array(
        [
            starts + chunk_offset,
            ends - starts + (window_bytes - 1),
            anchors[starts],
            n_anchors,
        ]
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * 0x9E3779B97F4A7C15 + right


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, doubling the width covered in each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values

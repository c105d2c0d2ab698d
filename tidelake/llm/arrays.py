"""Vectorized NumPy and Arrow helpers for processing batches of texts without per-byte loops."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8.
PADDING = 0xFF
SUB_BATCH_BYTES = 2 << 20


class Chunks(NamedTuple):
    """Fixed-width byte chunks with their source text indices (``owners``) and unpadded lengths."""

    owners: np.ndarray
    lengths: np.ndarray
    values: np.ndarray


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: counts per text, and indices (``places``) into ``distinct``."""

    counts: np.ndarray
    places: np.ndarray
    distinct: pa.Array


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def build_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of ``values`` between each pair of adjacent offsets into one binary value."""
    offsets = offsets * (values.itemsize * math.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and offsets of a string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    boundaries = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))[
        1:
    ].tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def iter_sub_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield sub-batches of a few megabytes to keep working memory independent of batch size."""
    return (
        texts[batch_slice]
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), SUB_BATCH_BYTES
        )
    )


def iter_paired_sub_batches(
    texts: pa.Array, other: pa.Array
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield aligned sub-batches of ``texts`` and another column from the same rows."""
    batch_slices = slice_by_size(pc.binary_length(texts).to_numpy(), SUB_BATCH_BYTES)
    return ((texts[batch_slice], other[batch_slice]) for batch_slice in batch_slices)


def chunk_texts(
    texts: pa.Array, width: int, overlap: int = 0, at_once: int = 2048
) -> Iterator[Chunks]:
    """Split texts into fixed-width chunks, yielding up to ``at_once`` chunks per batch.

    The chunks cover each text in full. An empty text produces one chunk containing only padding.
    """
    data, offsets = unpack_binary(texts)
    stride = width - overlap
    text_indices, chunk_indices = expand_runs(
        np.maximum(1, -((overlap - np.diff(offsets)) // stride))
    )
    starts = offsets[text_indices] + chunk_indices * stride
    lengths = np.minimum(width, offsets[text_indices + 1] - starts)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    for batch_start in range(0, len(text_indices), at_once):
        batch_slice = slice(batch_start, batch_start + at_once)
        values = windows[starts[batch_slice]]
        values[np.arange(width) >= lengths[batch_slice, None]] = PADDING
        yield Chunks(text_indices[batch_slice], lengths[batch_slice], values)


def normalise_letters(texts: pa.Array) -> pa.Array:
    """Lowercase each text and replace every run of non-letter characters with a single space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )


def split_on_whitespace(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize on ASCII whitespace and return ``(text_indices, tokens)``, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    text_indices, _ = expand_runs(list_lengths(token_lists))
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return text_indices[non_empty], tokens.filter(non_empty)


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    text_indices, tokens = split_on_whitespace(texts)
    encoded = tokens.dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return EncodedWords(counts, encoded.indices.to_numpy(), encoded.dictionary)


def hash_strings(strings: pa.Array, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
    """Return each string's full 64-bit hash, followed by one hash per prefix length in bytes.

    The full hash is reused when a string is no longer than the prefix.
    """
    data, offsets = unpack_binary(strings)
    starts, ends = offsets[:-1], offsets[1:]
    _, positions = expand_runs(ends - starts)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64((((positions + 1) << 8) | data).view(np.uint64)), out=prefix_sums[1:]
    )
    full_hashes = splitmix64(prefix_sums[ends] - prefix_sums[starts])
    prefix_hashes = [
        np.where(
            starts + n < ends,
            prefix_sums[np.minimum(ends, starts + n)] - prefix_sums[starts],
            full_hashes,
        )
        for n in prefix_lengths
    ]
    return np.stack([full_hashes, *prefix_hashes], axis=1)

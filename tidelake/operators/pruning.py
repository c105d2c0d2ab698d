"""Prefilter a large table during the scan to the rows that may match a set of join keys.

The keys are hashed into a split-block Bloom filter: a table of 512-bit blocks, where each key sets
one bit in every word of one block. The number of blocks is capped, so the filter can be broadcast
regardless of the key count. More keys only raise the false positive rate ahead of the exact join:
about 1% at 100 million keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tidelake.functions.columns import quoted

MAY_MATCH = "_may_match"
# Two bytes per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2_000_000

_BLOCK = "_block"
_WORDS = [f"_word_{i}" for i in range(8)]


def flag_bloom_matches(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a ``_may_match`` flag that is false only for rows with no match in ``keys``.

    ``n_keys`` is the approximate key count. The columns of ``keys`` must be a subset of those of
    ``df``. Matching is null-safe, and ``df`` is not shuffled.
    """
    key_cols = [quoted(name) for name in keys.columns]
    key_hash = xxhash64(*key_cols)
    block_id = pmod(
        key_hash, lit(max(1, min(MAX_BLOCKS, math.ceil(n_keys / KEYS_PER_BLOCK))))
    )
    masks = {word: _bit_mask(xxhash64(key_hash), i) for i, word in enumerate(_WORDS)}
    bloom_filter = (
        keys.to(df.select(*key_cols).schema.toNullable())
        .groupBy(block_id.alias(_BLOCK))
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    all_bits_set = least(
        *(col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    joined = df.join(broadcast(bloom_filter), block_id == col(_BLOCK), "left")
    return joined.withColumn(MAY_MATCH, coalesce(all_bits_set, lit(False))).drop(
        _BLOCK, *_WORDS
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, plus any Bloom filter false positives."""
    return flag_bloom_matches(df, keys, keys.count()).filter(MAY_MATCH).drop(MAY_MATCH)


def bloom_anti_join(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti-join with ``keys``, shuffling only candidate matches at the cost of a second scan."""
    flagged = flag_bloom_matches(df, keys, n_keys)
    false_positives = flagged.filter(MAY_MATCH).join(keys, keys.columns, "left_anti")
    return flagged.filter(~col(MAY_MATCH)).unionByName(false_positives).drop(MAY_MATCH)


def _bit_mask(hash_value: Column, word_index: int) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), shiftright(hash_value, 6 * word_index) % 64
    )

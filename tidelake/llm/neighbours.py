"""Nearest-neighbour search by inner product, as a block matrix join on 8-bit codes.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
one tile of the product matrix. A task multiplies the tile's int8 codes, which gives every inner
product up to a known quantisation error. Only pairs whose upper bound reaches a query's k-th best
lower bound are rescored in double precision. Each query's per-tile top-k lists are then heap-merged.

The bounds never exclude a true neighbour, so recall is 1. Work is proportional to queries times
candidates, and each vector is shuffled once per block of the other side.
"""

import heapq
import math
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    xxhash64,
)

from tidelake.llm.arrays import expand_runs, build_list_array
from tidelake.session import checkpoint_to_parquet, shuffles_released

BLOCK_ROWS = 8192
# Maximum number of lists per heap merge. Larger block counts are merged in multiple rounds.
FAN_IN = 256

_NEIGHBOURS_SCHEMA = "array<struct<vec_id: long, score: double>>"
_QUERY_BATCH_SIZE = 128
_MAX_QUANTISED_VALUE = 127
# Covers floating-point error in both the bounds and the exact sum.
_ROUNDING_TOLERANCE = 1e-9


class Quantised(NamedTuple):
    """Vectors approximated as ``codes * scales``, with their ``norms`` and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled)
        norms = np.linalg.norm(scaled, axis=1) * scales
        errors = (
            np.linalg.norm(scaled - codes, axis=1) * scales
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(codes.astype(np.int8), scales, norms, errors)

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all inner products, using the Cauchy-Schwarz inequality."""
        # Float matmul is faster than integer matmul, and exact while the sums fit in the mantissa.
        fits_float32 = self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 <= 1 << 24
        dtype = np.float32 if fits_float32 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates = products * np.outer(self.scales, other.scales)
        norms_and_errors = np.stack([self.norms, self.errors], axis=1)
        margins = norms_and_errors @ np.stack(
            [other.errors, other.norms + other.errors]
        )
        return estimates - margins, estimates + margins


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, or all of them if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score``. Ties go to the smaller id, and a query never matches its own
    id. Rows with a null id are dropped, as are vectors that are null, empty, zero, or contain a null
    or non-finite component. Duplicate ids are reduced to their greatest vector. Shorter vectors are
    zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    with shuffles_released(queries.sparkSession):
        queries, candidates = checkpoint_to_parquet(
            _clean_embeddings(queries)
        ), checkpoint_to_parquet(_clean_embeddings(candidates))
    n_row_blocks, n_col_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    left = queries.withColumns(
        {
            "row": _hash_block_id(n_row_blocks),
            "column": _explode_block_ids(n_col_blocks),
        }
    )
    right = candidates.withColumns(
        {
            "row": _explode_block_ids(n_row_blocks),
            "column": _hash_block_id(n_col_blocks),
        }
    )
    top_k = (
        left.groupBy("row", "column")
        .cogroup(right.groupBy("row", "column"))
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k
            ),
            f"query_id long, column long, nearest {_NEIGHBOURS_SCHEMA}",
        )
    )

    @arrow_udf(_NEIGHBOURS_SCHEMA)
    def merge_top_k(lists: pa.Array) -> pa.Array:
        merged = (
            heapq.merge(*query_lists, key=_neighbour_sort_key)
            for query_lists in lists.to_pylist()
        )
        return pa.array(
            [list(islice(neighbours, k)) for neighbours in merged],
            lists.type.value_type,
        )

    while n_col_blocks > 1:
        n_col_blocks = math.ceil(n_col_blocks / FAN_IN)
        top_k = (
            top_k.groupBy("query_id", (col("column") % n_col_blocks).alias("column"))
            .agg(collect_list("nearest").alias("nearest"))
            .withColumn("nearest", merge_top_k("nearest"))
        )
    ranked = top_k.select("query_id", posexplode_outer("nearest")).filter(
        "pos IS NOT NULL"
    )
    return ranked.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _clean_embeddings(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(isnotnull("vec_id") & is_finite & is_non_zero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))


def _neighbour_sort_key(neighbour: dict) -> tuple[float, int]:
    return -neighbour["score"], neighbour["vec_id"]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    counts = np.zeros(len(queries), np.int64)
    neighbour_ids = [np.empty(0, np.int64)]
    neighbour_scores = [np.empty(0)]
    if len(queries) and len(candidates):
        vectors = _to_matrix(
            [*queries["embedding"].chunks, *candidates["embedding"].chunks]
        )
        query_vecs = vectors[: len(queries)]
        candidate_vecs = vectors[len(queries) :]
        quantised = Quantised.of(candidate_vecs)
        candidates_by_dim = np.ascontiguousarray(candidate_vecs.T)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, columns = _prune_candidates(
                query_vecs[batch], quantised, query_ids[batch, None] == candidate_ids, k
            )
            # Accumulate in dimension order so that identical vectors get identical scores in any tile.
            scores = np.zeros(len(rows))
            for query_values, candidate_values in zip(
                query_vecs[batch].T, candidates_by_dim, strict=True
            ):
                scores += query_values[rows] * candidate_values[columns]
            n_rescored = np.bincount(rows, minlength=len(query_vecs[batch]))
            top_k_idx = np.lexsort((candidate_ids[columns], -scores, rows))[
                expand_runs(n_rescored)[1] < k
            ]
            counts[batch] = np.minimum(n_rescored, k)
            neighbour_ids.append(candidate_ids[columns[top_k_idx]])
            neighbour_scores.append(scores[top_k_idx])
    nearest = pa.StructArray.from_arrays(
        [np.concatenate(neighbour_ids), np.concatenate(neighbour_scores)],
        ["vec_id", "score"],
    )
    return pa.table(
        {
            "query_id": query_ids,
            "column": queries["column"],
            "nearest": build_list_array(counts, nearest),
        }
    )


def _prune_candidates(
    queries: np.ndarray, candidates: Quantised, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of the pairs that the error bounds cannot rule out of a query's top ``k``."""
    lower, upper = Quantised.of(queries).product_bounds(candidates)
    lower[excluded] = -np.inf
    kth = max(0, lower.shape[1] - k)
    return np.nonzero(
        (upper >= np.partition(lower, kth, axis=1)[:, kth, None]) & ~excluded
    )


def _to_matrix(chunks: list[pa.Array]) -> np.ndarray:
    vectors = pa.concat_arrays([chunk.cast(pa.list_(pa.float64())) for chunk in chunks])
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix

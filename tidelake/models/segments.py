"""Cluster rows by a few non-negative features, log-transformed and standardised.

K-means needs many iterations and several initialisations to avoid poor local optima. Those run on
a weighted grid of bounded size; only the last few iterations scan the full dataset.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from tidelake.session import cached, checkpoint_to_parquet, run_in_parallel

Centroids = list[tuple[float, ...]]

CELLS_PER_AXIS = 64
N_INITIALISATIONS = 8
# Centroids have converged once another update would reassign at most this fraction of rows.
CONVERGENCE_TOLERANCE = 0.005
# Round means to this precision so that floating-point summation order cannot change a segment.
DECIMALS = 8


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], n_segments: int
) -> DataFrame:
    """Add a deterministic ``segment`` column with values from 0 to ``n_segments - 1``."""
    df = checkpoint_to_parquet(df)
    feature_stats = df.agg(
        *(_scaling_stats(log1p(name)) for name in feature_cols)
    ).first()
    if not any(stats.spread for stats in feature_stats):
        return df.withColumn("segment", lit(0))

    log_features = list(zip(map(log1p, feature_cols), feature_stats))
    scaled_cols = {
        f"_axis_{i}": _standardise(value, stats)
        for i, (value, stats) in enumerate(log_features)
    }
    cell_coords = [
        _standardise(_snap_to_grid(value, stats), stats)
        for value, stats in log_features
    ]
    grid = df.groupBy(array(*cell_coords).alias("features")).agg(
        F.count("*").alias("weight")
    )
    scaled_df = df.withColumns(scaled_cols)
    centroids = _refine_centroids(
        scaled_df, list(scaled_cols), _select_initial_centroids(grid, n_segments)
    )
    return scaled_df.withColumn(
        "segment", _nearest_centroid(list(scaled_cols), centroids)
    ).drop(*scaled_cols)


def _scaling_stats(value: Column) -> Column:
    return struct(
        F.round(F.mean(value), DECIMALS).alias("mean"),
        F.round(stddev_pop(value), DECIMALS).alias("spread"),
        ((F.max(value) - F.min(value)) / CELLS_PER_AXIS).alias("cell"),
    )


def _standardise(value: Column, stats: Row) -> Column:
    return (value - stats.mean) / stats.spread if stats.spread else lit(0.0)


def _snap_to_grid(value: Column, stats: Row) -> Column:
    return rint(value / stats.cell) * stats.cell


def _select_initial_centroids(grid: DataFrame, n_segments: int) -> Centroids:
    # The grid size is bounded; a single sorted partition makes each seed's result deterministic.
    sorted_grid = grid.repartition(1).sortWithinPartitions("features")
    with cached(
        sorted_grid.withColumn("features", array_to_vector(col("features")))
    ) as cells:

        def fit(seed: int) -> tuple[float, Centroids]:
            k_means = KMeans(
                k=n_segments, seed=seed, weightCol="weight", maxIter=40, tol=0.01
            )
            model = k_means.fit(cells)
            return model.summary.trainingCost, sorted(
                map(tuple, model.clusterCenters())
            )

        return min(run_in_parallel(grid.sparkSession, fit, range(N_INITIALISATIONS)))[1]


def _refine_centroids(
    scaled_df: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> Centroids:
    """Run Lloyd's algorithm on all rows until the assignments converge within tolerance."""
    previous = centroids
    for iteration in count():
        is_reassigned = col("_segment") != _nearest_centroid(feature_cols, previous)
        mean = struct(*(F.round(F.mean(name), DECIMALS) for name in feature_cols))
        segments = (
            scaled_df.withColumn("_segment", _nearest_centroid(feature_cols, centroids))
            .groupBy("_segment")
            .agg(
                mean.alias("mean"),
                F.count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        n_reassigned = sum(row.moved for row in segments)
        n_rows = sum(row.size for row in segments)
        if iteration and n_reassigned <= CONVERGENCE_TOLERANCE * n_rows:
            break
        means = {row["_segment"]: tuple(row.mean) for row in segments}
        previous, centroids = centroids, [
            means.get(i, centroid) for i, centroid in enumerate(centroids)
        ]
    return previous


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    squared_distances = (
        " + ".join(
            f"pow({name} - ({float(value)!r}D), 2)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS far, {i} AS place)"
        for i, distance in enumerate(squared_distances)
    )
    return expr(f"array_min(array({candidates})).place")

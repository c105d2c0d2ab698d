"""Compute connected components by iterative graph contraction.

Each iteration relabels every node with the minimum of itself and its neighbours in a pseudo-random
order. That shrinks every component by a constant factor, so even a long chain needs only
O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). A hub's neighbours are never collected: all aggregates are minima and counts.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tidelake.functions.columns import all_not_null
from tidelake.operators.joins import lookup_join
from tidelake.session import Scratch, checkpoint_to_parquet


def build_edges_by_key(df: DataFrame, node: str, shared: str) -> DataFrame:
    """Build edges ``(a, b)`` connecting the ``node`` values that have the same ``shared`` value.

    Each node links only to its group's minimum, which gives the same connectivity as all pairs.
    """
    df = df.filter(all_not_null(node, shared)).select(shared, col(node).alias("b"))
    hubs = (
        df.groupBy(shared)
        .agg(F.min("b").alias("a"), F.max("b").alias("_greatest"))
        .filter("a <> _greatest")
    )
    return (
        lookup_join(df, hubs, shared, "inner")
        .filter("a <> b")
        .select("a", "b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its component's minimum node and size."""
    with Scratch() as scratch:
        edges = scratch.table(edges)
        label_maps = []
        for iteration in count():
            # Use each seed twice, so a hub's neighbours converge on one label in the second pass.
            label_maps.append(
                scratch.table(_compute_node_labels(edges, seed=iteration // 2))
            )
            previous_edges, edges = edges, scratch.table(
                _contract_edges(edges, label_maps[-1])
            )
            scratch.release(previous_edges)
            if edges.isEmpty():
                break

        # Compose the label maps in reverse so each join is only as large as its iteration's graph.
        labels = label_maps.pop()
        while label_maps:
            final_labels = labels.select(
                col("node").alias("label"), col("label").alias("_final")
            )
            composed = lookup_join(label_maps.pop(), final_labels, "label")
            labels = composed.select("node", coalesce("_final", "label").alias("label"))
        labels = checkpoint_to_parquet(labels)

    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, components, "label", "inner").drop("label")


def _compute_node_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("_first"),
        )
        .groupBy("node")
        .agg(F.min("_first")["id"].alias("label"))
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, label_map.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return edges.filter("new_a <> new_b").select(*endpoints).distinct()

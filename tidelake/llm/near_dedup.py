"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Improved consistent weighted sampling (Ioffe, 2010) draws samples on which two vectors agree with a
probability equal to their weighted Jaccard similarity. The samples are split into LSH bands, and
vectors that agree on a whole band share a bucket. Candidates are verified on their full vectors,
and each connected component of the verified edges is a cluster.

The more duplicates a text has, the lower the IDF of its shingles relative to those of an edit, so
the same edit would separate a document from a large cluster but not from a small one. Each vector
is therefore sampled and compared in two variants, either of which can produce an edge: with raw
weights, and with weights clipped to their median. After clipping, an edit weighs no more than the
text it replaces.

Buckets are never capped or expanded into pairs. Identical vectors are deduplicated up front.
Buckets are grouped into neighbourhoods by their hub, the member with the lowest mean weight. Each
neighbourhood is verified in bounded-size tiles that return only a spanning forest. If it needs
several tiles, a second pass compares the members outside its largest cluster with all the others,
so no edge is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tidelake.functions.columns import quoted
from tidelake.llm.arrays import build_list_array, splitmix64, unpack_binary
from tidelake.llm.corpus import document_key
from tidelake.llm.shingles import clip_to_median, compute_tfidf_vectors
from tidelake.operators.components import connected_components
from tidelake.operators.joins import lookup_join
from tidelake.operators.pruning import MAY_MATCH, flag_bloom_matches
from tidelake.session import Scratch, checkpoint_to_parquet, shuffles_released

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair with similarity 0.8 has a 1 in 20,000 chance of sharing no band.
N_BANDS, BAND_SAMPLES = 25, 5
# Approximate limits on the vectors and shingles in one block of a neighbourhood.
BLOCK_VECTORS, BLOCK_SHINGLES = 128, 1 << 20

_SHINGLE_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-7


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    n_bands: int = N_BANDS,
    band_samples: int = BAND_SAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    Documents are clustered transitively when their weighted Jaccard similarity reaches
    ``threshold`` on either raw or median-clipped TF-IDF weights. The smallest ``doc_id`` in a
    cluster is its ``class_id`` and is kept; null ids sort first. Case and whitespace are ignored.
    Texts shorter than a shingle match only texts with the same words, and null, empty and blank
    texts match each other. Rows with the same id and text are duplicates and get the same result.
    An empty input returns no rows.
    """
    clusters = _cluster_documents(docs, threshold, shingle_words, n_bands, band_samples)
    return clusters.select(
        "doc.doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("doc") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` cluster.

    Only rows that may have a duplicate are sorted and shuffled, at the cost of a second scan.
    """
    clusters = _cluster_documents(docs, threshold, SHINGLE_WORDS, N_BANDS, BAND_SAMPLES)
    keyed_docs = docs.select(
        document_key(), struct(*map(quoted, docs.columns)).alias("row")
    )
    duplicate_keys = clusters.filter("class_size > 1").select("doc")
    flagged = flag_bloom_matches(keyed_docs, duplicate_keys, duplicate_keys.count())
    representatives = clusters.filter("doc = keeper")
    deduplicated = (
        flagged.filter(MAY_MATCH)
        .join(representatives, "doc", "left_semi")
        .dropDuplicates(["doc"])
    )
    return flagged.filter(~col(MAY_MATCH)).unionByName(deduplicated).select("row.*")


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a vector's weighted MinHash signature, hashing each sampled shingle and its step.

    A shingle's random variates are derived from its hash, so they are consistent across vectors.
    """
    seeds = splitmix64(np.arange(1, 5 * n_samples // 4 + 2, dtype=np.uint64))
    min_keys = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    sample_idx = np.arange(n_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = splitmix64(shingles[batch, None] ^ seeds).view(np.uint16)[
            :, : 5 * n_samples
        ]
        uniform = np.split((bits.astype(np.float32) + 0.5) / 65536, 5, axis=1)
        width = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        steps = np.floor(np.log(weights[batch, None]) / width + uniform[4])
        keys = np.log(scale) - width * (steps - uniform[4] + 1)
        min_idx = keys.argmin(axis=0)
        batch_samples = shingles[batch][min_idx] + steps[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(keys[min_idx, sample_idx] < min_keys, batch_samples, samples)
        min_keys = np.minimum(min_keys, keys[min_idx, sample_idx])
    return splitmix64(samples ^ seeds[:n_samples])


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    n_bands: int,
    band_samples: int,
) -> DataFrame:
    """Return each row's ``doc`` key with its cluster's representative (``keeper``) and ``class_size``."""
    threshold -= _ROUNDING_TOLERANCE
    with Scratch() as scratch, shuffles_released(docs.sparkSession):
        # Similarity is bounded by the fraction of a document's weight shared with other documents.
        # If that fraction is below the threshold, the document is a singleton and needs no vector.
        vectors = compute_tfidf_vectors(docs, shingle_words, least_shared=threshold)
        node_id = unhex(sha2(concat("shingles", "weights"), 256))
        doc_nodes = scratch.table(vectors.withColumn("node", node_id))
        unique_vectors = doc_nodes.drop("doc").dropna().dropDuplicates(["node"])
        sketched = unique_vectors.withColumn("sketch", _sketch(n_bands, band_samples))
        nodes = scratch.table(sketched.select(*unique_vectors.columns, "sketch.*"))
        labels = _compute_cluster_labels(nodes, threshold, scratch)

        labelled = _with_cluster_labels(
            doc_nodes.select("doc", "node").dropna(), labels
        )
        cluster_stats = labelled.groupBy("label").agg(
            F.min("doc").alias("keeper"), count("*").alias("class_size")
        )
        clustered = lookup_join(labelled, cluster_stats, "label", "inner").select(
            "doc", "keeper", "class_size"
        )
        singletons = doc_nodes.filter(isnull("node")).selectExpr("doc", "doc", "1L")
        return checkpoint_to_parquet(clustered.union(singletons))


def _sketch(n_bands: int, band_samples: int) -> Column:
    @arrow_udf("buckets array<long>, n_shingles long, rarity double")
    def compute_sketch(packed_shingles: pa.Array, packed_weights: pa.Array) -> pa.Array:
        shingles, offsets = unpack_binary(packed_shingles, np.uint64)
        weights, _ = unpack_binary(packed_weights, np.float32)
        sizes = np.diff(offsets)
        variants = weights, clip_to_median(weights, offsets)
        signatures = [
            weighted_minhash(
                shingles[start:end], variant[start:end], n_bands * band_samples
            )
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
            for variant in variants
        ]
        buckets = np.reshape(signatures, (-1, band_samples)).sum(axis=1).view(np.int64)
        mean_weights = np.add.reduceat(weights, offsets[:-1], dtype=np.float64) / sizes
        return pa.StructArray.from_arrays(
            [
                build_list_array(np.full(len(sizes), len(variants) * n_bands), buckets),
                sizes,
                mean_weights,
            ],
            ["buckets", "n_shingles", "rarity"],
        )

    return compute_sketch("shingles", "weights")


def _compute_cluster_labels(
    nodes: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return the cluster ``label`` of every ``node`` that is connected to another."""
    neighbours = scratch.table(_assign_blocks(_find_bucket_hubs(nodes)))
    # Replicate the hub to every block of its neighbourhood so that clusters connect across blocks.
    block_ids = when(expr("node = hub"), _all_block_ids("n_blocks")).otherwise(
        array("block")
    )
    tile_assignments = neighbours.withColumn("block", explode(block_ids)).selectExpr(
        "hub", "block", "0L AS probe_block", "node", "node AS label", "true AS is_probe"
    )
    labels = scratch.table(
        _label_components(_verify_candidate_pairs(tile_assignments, nodes, threshold))
    )

    multi_block = neighbours.filter("n_blocks > 1")
    if multi_block.isEmpty():
        return labels
    tile_assignments = _assign_remaining_tiles(
        scratch.table(_with_cluster_labels(multi_block, labels)), scratch
    )
    edges = scratch.table(_verify_candidate_pairs(tile_assignments, nodes, threshold))
    if edges.isEmpty():
        return labels
    merged_labels = _label_components(edges)
    relabelled = _with_cluster_labels(
        labels.toDF("member", "node"), merged_labels
    ).select("member", "label")
    return merged_labels.union(relabelled).distinct()


def _find_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of every bucket it shares with another node."""
    bucket = explode(array_distinct("buckets")).alias("bucket")
    bucket_entries = nodes.select("node", "n_shingles", "rarity", bucket)
    hubs = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.min(struct("rarity", "node"))["node"].alias("hub"),
            count("*").alias("size"),
        )
        .filter("size > 1")
    )
    # Force a sort-merge join: Spark badly underestimates the exploded rows and might broadcast them.
    candidates = lookup_join(bucket_entries.hint("merge"), hubs, "bucket", "inner")
    return candidates.select("hub", "node", "n_shingles").distinct()


def _assign_blocks(neighbours: DataFrame) -> DataFrame:
    """Hash-partition each hub's rows into ``n_blocks`` blocks of bounded size."""
    blocks_needed = greatest(
        count("*") / BLOCK_VECTORS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    block_counts = neighbours.groupBy("hub").agg(ceil(blocks_needed).alias("n_blocks"))
    block_id = pmod(xxhash64("hub", "node"), col("n_blocks"))
    return lookup_join(neighbours, block_counts, "hub", "inner").withColumn(
        "block", block_id
    )


def _assign_remaining_tiles(neighbours: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles that compare nodes outside a neighbourhood's largest cluster with all its blocks."""
    largest_clusters = (
        neighbours.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(F.max(struct("count", "label"))["label"].alias("main"))
    )
    remaining = (
        lookup_join(neighbours, largest_clusters, "hub", "inner")
        .filter("label <> main")
        .drop("block")
    )
    remaining = _assign_blocks(remaining.withColumnRenamed("n_blocks", "n_to_meet"))
    remaining = scratch.table(remaining.withColumnRenamed("block", "probe_block"))
    probes = remaining.withColumn("block", explode(_all_block_ids("n_to_meet")))
    probe_block_counts = remaining.groupBy("hub").agg(
        F.max("n_blocks").alias("n_visits")
    )
    candidates = lookup_join(neighbours, probe_block_counts, "hub", "inner")
    candidates = candidates.withColumn(
        "probe_block", explode(_all_block_ids("n_visits"))
    )
    columns = "hub", "block", "probe_block", "node", "label"
    probes = probes.selectExpr(*columns, "true AS is_probe")
    return probes.union(candidates.selectExpr(*columns, "false AS is_probe"))


def _all_block_ids(n_blocks: str) -> Column:
    return sequence(lit(0), col(n_blocks) - 1)


def _verify_candidate_pairs(
    tile_assignments: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` between the labels connected by similar pairs within each tile."""
    return (
        lookup_join(
            tile_assignments.hint("merge"),
            nodes.select("node", "shingles", "weights"),
            "node",
            "inner",
        )
        .groupBy("hub", "block", "probe_block")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold), "a binary, b binary"
        )
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("label")
    labels = tile["label"].combine_chunks().dictionary_encode()
    label_idx = labels.indices.to_numpy()
    roots = np.arange(len(labels.dictionary))
    for similarities in _iter_jaccard_similarities(tile):
        matched_roots = roots[label_idx[similarities >= threshold]]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
        if not roots.any():
            break
    label_values = labels.dictionary
    merged_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"a": label_values.take(roots[merged_idx]), "b": label_values.take(merged_idx)}
    )


def _iter_jaccard_similarities(tile: pa.Table) -> Iterator[np.ndarray]:
    """Yield each probe's weighted Jaccard similarity to every tile row, for clipped then raw weights."""
    shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
    raw_weights, _ = unpack_binary(tile["weights"], np.float32)
    vocab, vocab_idx = np.unique(shingles, return_inverse=True)
    for weights in np.array(
        [clip_to_median(raw_weights, offsets), raw_weights], np.float64
    ):
        totals = np.add.reduceat(weights, offsets[:-1])
        for probe in np.flatnonzero(tile["is_probe"]):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            dense_probe = np.bincount(
                vocab_idx[probe_slice], weights[probe_slice], len(vocab)
            )
            intersection = np.add.reduceat(
                np.minimum(dense_probe[vocab_idx], weights), offsets[:-1]
            )
            yield intersection / (totals + totals[probe] - intersection)


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select("node", col("group_id").alias("label"))


def _with_cluster_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the cluster ``label`` of each row's ``node``, defaulting to the node itself if isolated."""
    return lookup_join(rows, labels, "node").withColumn(
        "label", coalesce("label", "node")
    )

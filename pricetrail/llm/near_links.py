"""Find enough verified edges to connect all similar sets that share an LSH bucket.

A skewed bucket may hold a third of all sets, so its pairs are never enumerated. Instead:

1. Compare each set with one pivot. This connects a cluster of near duplicates in linear time.
2. In buckets that still have multiple labels, prune sets with too many shingles unique to them.
   This bound is exact, and eliminates buckets caused only by shared boilerplate.
3. Group the remaining sets into neighbourhoods, which `near_tiles` connects exactly.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.batches import sliced_udf
from pricetrail.llm.near_tiles import overlap_bound_sql, find_neighbourhood_edges
from pricetrail.llm.setsketch import (
    BAND_DTYPE,
    SketchedSets,
    estimate_similarity,
    is_similar,
)
from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize


def shared_buckets(nodes: DataFrame, n_bands: int) -> DataFrame:
    """Return (node, bucket, bucket_size) for each band in which a node collides with another."""
    band_hash = f"xxhash64(band, substring(registers, {BAND_DTYPE.itemsize} * band + 1, {BAND_DTYPE.itemsize}))"
    banded = nodes.selectExpr(
        "node",
        f"explode(transform(sequence(0, {n_bands - 1}), band -> {band_hash})) AS bucket",
    )
    bucket_sizes = banded.groupBy("bucket").agg(F.expr("count(*) AS bucket_size"))
    return join_per_key(banded, bucket_sizes.filter("bucket_size > 1"), ["bucket"])


def find_spanning_edges(
    members: DataFrame, node_sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return (node, other) edges that connect every similar pair sharing a bucket.

    `members` comes from `shared_buckets`. `node_sets` has one row per node in `members`, with
    n_shingles, registers, shingles and `reach`, the total size of the node's buckets.
    """
    labels = materialize(_pivot_labels(members, node_sets, percent))
    unresolved = materialize(_multi_label_buckets(members, labels))
    neighbours = materialize(
        _group_buckets_by_anchor(
            _filter_by_overlap_bound(unresolved, node_sets, percent)
        )
    )
    pivot_edges = labels.filter("node != label").selectExpr("node", "label AS other")
    return pivot_edges.union(
        find_neighbourhood_edges(neighbours, node_sets, percent, block_shingles)
    )


def _pivot_labels(members: DataFrame, node_sets: DataFrame, percent: int) -> DataFrame:
    """Return (node, n_shingles, label), where label is the pivot if similar, or the node itself.

    A bucket's pivot is its member with the highest `reach`. Each node uses its most frequent pivot.
    """
    bucket_pivots = (
        join_per_key(members, node_sets.select("node", "reach"), ["node"])
        .groupBy("bucket")
        .agg(F.expr("max(struct(reach, node)) AS pivot"))
    )
    node_pivots = (
        join_per_key(members, bucket_pivots, ["bucket"])
        .filter("node != pivot.node")
        .groupBy("node")
        .agg(F.mode("pivot.node", deterministic=True).alias("pivot"))
    )
    set_struct = "struct(registers, shingles)"
    pairs = join_per_key(
        node_pivots.join(node_sets.selectExpr("node", f"{set_struct} AS own"), "node"),
        node_sets.selectExpr("node AS pivot", f"{set_struct} AS other"),
        ["pivot"],
    )

    def verify_pairs(*columns: pa.Array) -> pa.Array:
        left = SketchedSets.of(*columns[:2])
        right = SketchedSets.of(*columns[2:])
        sketches = (left.registers, right.registers)
        sizes = (left.sizes, right.sizes)
        _, candidate_mask = estimate_similarity(sketches, sizes, percent / 100)
        checks = zip(candidate_mask.tolist(), left.sets, right.sets)
        return pa.array(
            [
                is_candidate and is_similar(a, b, percent)
                for is_candidate, a, b in checks
            ],
            pa.bool_(),
        )

    is_match = sliced_udf(verify_pairs, pa.bool_())(
        "own.registers", "own.shingles", "other.registers", "other.shingles"
    )
    verified = pairs.select("node", "pivot", is_match.alias("is_link"))
    return node_sets.join(verified, "node", "left").selectExpr(
        "node", "n_shingles", "if(is_link, pivot, node) AS label"
    )


def _multi_label_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-label buckets, with the minimum set size as `least_shingles`."""
    labelled = join_per_key(members.select("node", "bucket"), labels, ["node"])
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.expr("min(label) < max(label) AS is_divided"),
            F.expr("min(n_shingles) AS least_shingles"),
        )
        .filter("is_divided")
        .drop("is_divided")
    )
    return join_per_key(labelled, unresolved_buckets, ["bucket"])


def _filter_by_overlap_bound(
    members: DataFrame, node_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep members whose overlap with the union of the other sets could meet the threshold."""
    unique_counts = (
        node_sets.join(members, "node", "left_semi")
        .selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.expr("min(node) AS node"), F.expr("count(*) AS holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.expr("count(*) AS n_private"))
    )
    with_counts = join_per_key(members, unique_counts, ["node"], "left")
    return with_counts.filter(
        overlap_bound_sql("(n_shingles - coalesce(n_private, 0))", percent)
    )


def _group_buckets_by_anchor(members: DataFrame) -> DataFrame:
    """Group multi-label buckets by their most frequent label, the `anchor`.

    Each set in a cluster of duplicates is then emitted once, rather than once per band.
    """
    members = materialize(members.select("bucket", "node", "label", "n_shingles"))
    anchors = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, label)).label AS anchor"),
            F.expr("count(*) AS labels"),
        )
        .filter("labels > 1")
    )
    with_anchors = join_per_key(members, anchors, ["bucket"])
    return with_anchors.select("anchor", "node", "label", "n_shingles").distinct()

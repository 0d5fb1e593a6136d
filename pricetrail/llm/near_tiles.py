"""Exact similarity join within neighbourhoods of any size, computed in bounded-size tiles.

A neighbourhood consists of (anchor, node, label, n_shingles) rows. Nodes with the same label are
already connected. Nodes whose label equals the anchor are `tied` and the rest are `loose`, so
only pairs with at least one loose node need to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.setsketch import (
    BAND_DTYPE,
    SketchedSets,
    estimate_similarity,
    is_similar,
)
from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize

# Fixed overhead per set, in shingles, so that a block is bounded in rows as well as bytes.
_SET_OVERHEAD = 2000

_PARTITION_KEYS = ("anchor", "part")
_SHINGLE_KEYS = ("anchor", "shingle")
_MEMBER_COLUMNS = ("node", "label", "n_shingles")


def overlap_bound_sql(overlap: str, percent: int) -> str:
    """Build SQL testing if `overlap` could match a set of at least `least_shingles` shingles."""
    return f"100 * {overlap} >= {percent} * (n_shingles + greatest(least_shingles - {overlap}, 0))"


def find_neighbourhood_edges(
    neighbours: DataFrame, sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return enough (node, other) edges between labels to connect every similar pair."""
    unpartitioned = neighbours.selectExpr("anchor", "0L AS part", *_MEMBER_COLUMNS)
    oversized = materialize(
        _plan_blocks(unpartitioned, block_shingles).filter("loose + tied > 2")
    )
    oversized_members = neighbours.join(oversized, "anchor", "left_semi")
    partitions = materialize(
        _partition_by_rare_shingle(oversized_members, sets, percent)
    )

    # Both plans are exact, so split an oversized neighbourhood only if that replicates less data.
    costs = (
        _plan_blocks(partitions, block_shingles)
        .groupBy("anchor")
        .agg(F.sum("cost").alias("in_parts"))
    )
    split_anchors = oversized.join(costs, "anchor", "left").filter(
        "coalesce(in_parts, 0) < cost"
    )
    unsplit = unpartitioned.join(split_anchors, "anchor", "left_anti")
    selected = unsplit.union(partitions.join(split_anchors, "anchor", "left_semi"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        columns = (tile[name].combine_chunks() for name in ("registers", "shingles"))
        edges = _spanning_forest(
            tile["label"].to_numpy(), SketchedSets.of(*columns), percent
        )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    tiles = _replicate_to_tiles(materialize(selected), sets, block_shingles).groupBy(
        *_PARTITION_KEYS, "low", "high"
    )
    return tiles.applyInArrow(find_tile_edges, "node long, other long")


def _partition_by_rare_shingle(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Split neighbourhoods into overlapping partitions so that every candidate pair shares one.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). With shingles ordered from rare to common, the overlap of two sets is at most either
    set's suffix length (`rest`) from their first shared shingle. A partition holds the sets whose
    suffix at a given shingle is long enough. Its id is a hash of its members, so the shingles
    produced by a single edit collapse into one partition.
    """
    exploded = join_per_key(
        members, sets.select("node", "shingles"), ["node"]
    ).selectExpr("anchor", *_MEMBER_COLUMNS, "explode(shingles) AS shingle")
    suffix_length = (
        "count(*) OVER (PARTITION BY anchor, node ORDER BY holders DESC, shingle)"
    )
    prefixes = materialize(
        _filter_multi_label_shingles(exploded, "count(*) AS holders")
        .selectExpr(*exploded.columns, f"{suffix_length} AS rest")
        .filter(f"100 * rest >= {percent} * n_shingles")
    )
    candidates = _filter_multi_label_shingles(
        prefixes, "min(n_shingles) AS least_shingles"
    )
    candidates = candidates.filter(overlap_bound_sql("rest", percent))
    partitions = _filter_multi_label_shingles(
        candidates, "bit_xor(xxhash64(node)) AS part"
    )
    return partitions.select(*_PARTITION_KEYS, *_MEMBER_COLUMNS).distinct()


def _filter_multi_label_shingles(shingles: DataFrame, agg_expr: str) -> DataFrame:
    """Keep rows whose shingle occurs under multiple labels, adding `agg_expr` per shingle."""
    is_multi_label = F.expr("min(label) < max(label) AS is_divided")
    stats = (
        shingles.groupBy(*_SHINGLE_KEYS)
        .agg(F.expr(agg_expr), is_multi_label)
        .filter("is_divided")
    )
    return join_per_key(shingles, stats.drop("is_divided"), _SHINGLE_KEYS)


def _plan_blocks(partitions: DataFrame, block_shingles: int) -> DataFrame:
    """Compute each partition's `loose` and `tied` block counts and its tile replication `cost`."""
    weight_template = f"double(sum(if({{}}, n_shingles + {_SET_OVERHEAD}, 0)))"
    weights = partitions.groupBy(*_PARTITION_KEYS).agg(
        F.expr(weight_template.format("label != anchor")).alias("loose_weight"),
        F.expr(weight_template.format("label = anchor")).alias("tied_weight"),
    )
    return weights.selectExpr(
        *_PARTITION_KEYS,
        f"ceil(loose_weight / {block_shingles}) AS loose",
        f"greatest(ceil(tied_weight / {block_shingles}), 1) AS tied",
        "loose_weight * (loose + tied - 1) + tied_weight * loose AS cost",
    )


def _replicate_to_tiles(
    partitions: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash each partition into blocks and replicate each set to every tile containing its block.

    A tile is a pair of blocks. Tied blocks are numbered last and are paired only with loose ones.
    """
    block = "if(label = anchor, loose + pmod(xxhash64(node), tied), pmod(xxhash64(node), loose))"
    partners = "sequence(0, if(label = anchor, loose, loose + tied) - 1)"
    with_block_counts = join_per_key(
        partitions, _plan_blocks(partitions, block_shingles), _PARTITION_KEYS
    )
    return (
        join_per_key(
            with_block_counts, sets.select("node", "registers", "shingles"), ["node"]
        )
        .selectExpr("*", f"{block} AS block", f"explode({partners}) AS partner")
        .filter("block != partner")
        .selectExpr(
            *_PARTITION_KEYS,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "label",
            "registers",
            "shingles",
        )
    )


def _spanning_forest(
    labels: np.ndarray, sketched: SketchedSets, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield label pairs with a verified match, skipping pairs that are already connected."""
    registers, sets, sizes = sketched
    components = labels.copy()
    bands = registers.view(BAND_DTYPE)
    for i in range(1, len(sets)):
        unconnected = np.flatnonzero(components[:i] != components[i])
        candidates = unconnected[(bands[unconnected] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates, may_match = estimate_similarity(
            (registers[i], registers[candidates]),
            (sizes[i], sizes[candidates]),
            percent / 100,
        )
        for j in candidates[may_match][np.argsort(-estimates[may_match])]:
            if components[j] != components[i] and is_similar(sets[i], sets[j], percent):
                components[components == components[j]] = components[i]
                yield labels[i], labels[j]

"""Cluster near-duplicate documents by the similarity of their word shingles.

Texts are sketched map-side, without a shuffle. Documents with identical shingle sets collapse into
one node. Only nodes that share an LSH band are read again to build their full shingle sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.batches import sliced_udf, text_or_empty
from pricetrail.llm.near_links import shared_buckets, find_spanning_edges
from pricetrail.llm.setsketch import REGISTERS_PER_BAND, shingle_sets, sketch_sets
from pricetrail.operators.components import connected_components
from pricetrail.operators.keyed import join_per_key, flag_bloom_matches
from pricetrail.sources.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and the LSH settings for candidate generation.

    With 40 bands of four registers, the false negative rate is one in four million at exactly 75
    percent similarity, and one in a billion at 80 percent. A lower `percent` needs more bands.
    `block_shingles` bounds per-task memory and doesn't affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    block_shingles: int = 2**20


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Clusters are the connected components of the verified edges. Each is identified by its smallest
    doc_id, which is the document kept. A null or wordless text has no shingles and is a singleton.
    Duplicate rows get the same result. Null doc_ids sort last, and different texts with the same
    doc_id are treated as separate documents. Other columns are ignored.
    """
    return _assign_components(docs, config).selectExpr(
        "key.doc_id AS doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as kept, with all their columns.

    Rows with the same doc_id and text are deduplicated. Rows without duplicates aren't shuffled.
    """
    duplicates = materialize(
        _assign_components(docs, config)
        .groupBy("key", F.expr("key = first AS kept"))
        .count()
        .filter("count > 1 OR NOT kept")
    )
    flagged = flag_bloom_matches(
        docs.select(_document_key(), F.struct("*").alias("row")), duplicates, ["key"]
    )
    deduplicated = (
        join_per_key(
            flagged.filter("may_be_wanted"),
            duplicates.select("key", "kept"),
            ["key"],
            "left",
        )
        .filter("kept IS NOT FALSE")
        .dropDuplicates(["key"])
    )
    return (
        flagged.filter("NOT may_be_wanted")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _document_key() -> Column:
    """Build the composite key used to identify and sort documents."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("is_unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, "text").alias("hash"),
    ).alias("key")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (key, n_shingles, first) per row, where `first` is its component's smallest key."""
    texts = docs.select(_document_key(), text_or_empty().alias("text"))
    sketches = materialize(
        texts.select("key", _sketch("text", config).alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.expr("min(struct(key, n_shingles, registers)) AS first"))
        .selectExpr("monotonically_increasing_id() AS node", "digest", "first.*")
    )
    members = materialize(shared_buckets(nodes, config.bands))
    node_sets = materialize(
        _candidate_shingle_sets(texts, nodes, members, config.shingle_words)
    )
    edges = find_spanning_edges(
        members, node_sets, config.percent, config.block_shingles
    )
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS node", "other AS group"
    )

    components = materialize(
        nodes.join(
            connected_components(materialize(endpoints)), "node", "left"
        ).selectExpr("digest", "key", "coalesce(component, node) AS component")
    )
    min_keys = components.groupBy("component").agg(F.min("key").alias("first"))
    min_key_by_digest = join_per_key(components, min_keys, ["component"]).select(
        "digest", "first"
    )
    return join_per_key(sketches, min_key_by_digest, ["digest"], "left").selectExpr(
        "key", "n_shingles", "coalesce(first, key) AS first"
    )


def _sketch(text_col: str, config: SimilarityConfig) -> Column:
    """Compute the size, 128-bit digest and sketch registers of each text's shingle set."""
    return_type = pa.struct(
        {"n_shingles": pa.int64(), "digest": pa.binary(), "registers": pa.binary()}
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, config.shingle_words)
        sketched = zip(sets, sketch_sets(sets, config.bands * REGISTERS_PER_BAND))
        rows = [
            (len(shingles), xxhash.xxh3_128_digest(shingles), sketch.tobytes())
            for shingles, sketch in sketched
        ]
        return pa.array(rows, return_type)

    return sliced_udf(sketch_batch, return_type)(text_col)


def _candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the nodes that share a bucket, with their shingles and total bucket size (`reach`)."""
    return_type = pa.list_(pa.int64())

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(texts, shingle_words)
            ],
            return_type,
        )

    bucket_totals = members.groupBy("node").agg(F.expr("sum(bucket_size) AS reach"))
    candidates = materialize(nodes.drop("digest").join(bucket_totals, "node"))
    candidate_texts = (
        flag_bloom_matches(texts, candidates, ["key"])
        .filter("may_be_wanted")
        .dropDuplicates(["key"])
    )
    return candidates.join(candidate_texts, "key").select(
        "node",
        "n_shingles",
        "reach",
        "registers",
        sliced_udf(compute_shingles, return_type)("text").alias("shingles"),
    )

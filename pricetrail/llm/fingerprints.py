"""Additive fingerprints: a multiset of paragraphs hashes to the sum of the paragraph hashes.

A paragraph is a non-empty line. It is hashed to a vector of 16-bit lanes, and vectors are summed
modulo 2^16 (Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). The result
is order-independent, and paragraphs can be inserted or deleted without reading the others.

The first lanes are uniform and make accidental collisions negligible. The others are 1 or -1 and
form a sketch of the multiset, from which `fingerprint_similarity` estimates the overlap.
"""

from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import ColumnOrName
from pricetrail.llm.batches import sliced_udf, text_or_empty

UNIFORM_LANES = 64
SIGN_LANES = 192

_MODULUS = 2**16
_HASH_BYTES = 2 * UNIFORM_LANES + SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a text as an array of smallint lanes.

    Returns zeros if the text is null or has no paragraphs. Repeated paragraphs are counted
    modulo 65,536.
    """
    return sliced_udf(_compute_fingerprints, pa.list_(pa.int16()))(text_or_empty(text))


def insert_paragraphs(lanes: ColumnOrName, paragraphs: ColumnOrName) -> Column:
    """Return the fingerprint after inserting the paragraphs of a text at any position."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_smallint(a.cast("int") + b),
    )


def delete_paragraphs(lanes: ColumnOrName, paragraphs: ColumnOrName) -> Column:
    """Return the fingerprint after removing the paragraphs of a text."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_smallint(a.cast("int") - b),
    )


def update_fingerprint(
    lanes: ColumnOrName,
    text: ColumnOrName,
    start: Column,
    length: Column,
    replacement: Column,
) -> Column:
    """Return the fingerprint after replacing `length` code points at zero-based offset `start`.

    Only the paragraphs affected by the edit are hashed. The range is clamped to the text, and a
    null or negative start or length is treated as 0.
    """
    text, replacement = text_or_empty(text), text_or_empty(replacement)
    start, length = (
        F.least(F.greatest(value, F.lit(0)), F.length(text)).cast("int")
        for value in (start, length)
    )
    line_prefix = F.substring_index(F.left(text, start), "\n", -1)
    line_suffix = F.substring_index(F.substr(text, start + length + 1), "\n", 1)
    old_lines = F.concat(line_prefix, F.substr(text, start + 1, length), line_suffix)
    new_lines = F.concat(line_prefix, replacement, line_suffix)
    return insert_paragraphs(delete_paragraphs(lanes, old_lines), new_lines)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints share, from 0 to 1.

    Uses the Tanimoto coefficient of the sign lanes, with a standard error of about 0.05. Equal
    fingerprints score exactly 1, including those of empty texts. Returns null if either is null.
    """
    left, right = (
        F.slice(lanes, UNIFORM_LANES + 1, SIGN_LANES) for lanes in (left, right)
    )

    def add_lane(acc: Column, lane: Column) -> Column:
        a = lane["a"].cast("long")
        b = lane["b"].cast("long")
        return F.struct(
            (acc["shared"] + a * b).alias("shared"),
            (acc["apart"] + (a - b) * (a - b)).alias("apart"),
        )

    def compute_tanimoto(acc: Column) -> Column:
        overlap = F.greatest(acc["shared"], F.lit(0))
        return F.when(acc["apart"] == 0, 1.0).otherwise(
            overlap / (overlap + acc["apart"])
        )

    zero = F.lit(0).cast("long")
    lanes = F.arrays_zip(left.alias("a"), right.alias("b"))
    return F.aggregate(
        lanes,
        F.struct(zero.alias("shared"), zero.alias("apart")),
        add_lane,
        compute_tanimoto,
    )


def digest(lanes: ColumnOrName) -> Column:
    """Hash a fingerprint to 64 hex digits for use as a grouping or join key. Preserves nulls."""
    return F.sha2(F.to_json(lanes), 256)


def sum_fingerprints(df: DataFrame, key: str, lanes: ColumnOrName) -> DataFrame:
    """Aggregate to one (key, fingerprint) row per key, however paragraphs are split across rows.

    Use this to compare two copies of a corpus shard by shard. Partial aggregation runs before the
    shuffle, so hot keys cause no skew. Null keys form a group; null fingerprints are skipped.
    """
    return (
        df.select(F.col(key).alias("key"), F.posexplode(lanes).alias("lane", "value"))
        .groupBy("key", "lane")
        .agg(_wrap_to_smallint(F.sum("value")).alias("value"))
        .groupBy("key")
        .agg(
            F.expr("sort_array(collect_list(struct(lane, value))).value AS fingerprint")
        )
        .withColumnRenamed("key", key)
    )


def _wrap_to_smallint(total: Column) -> Column:
    return (F.pmod(total + _MODULUS // 2, _MODULUS) - _MODULUS // 2).cast("smallint")


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), UNIFORM_LANES + SIGN_LANES), np.int16)
    for lanes, text in zip(sums, texts.cast(pa.binary()).to_pylist()):
        for paragraphs in batched(
            filter(None, text.split(b"\n")), _PARAGRAPH_BATCH_SIZE
        ):
            digests = b"".join(
                shake_128(paragraph).digest(_HASH_BYTES) for paragraph in paragraphs
            )
            hashes = np.frombuffer(digests, np.uint8).reshape(-1, _HASH_BYTES)
            signs = (
                2 * np.unpackbits(hashes[:, 2 * UNIFORM_LANES :], axis=1).view(np.int8)
                - 1
            )
            uniform = hashes[:, : 2 * UNIFORM_LANES].view("<i2")
            lanes += np.hstack([uniform, signs]).sum(axis=0, dtype=np.int16)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * sums.shape[1], sums.ravel()
    )

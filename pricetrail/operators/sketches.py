"""Approximate queries over offer history using compact, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.districts import ALL, NONE, with_price_per_m2
from pricetrail.operators.history import with_link_key
from pricetrail.operators.keyed import join_per_key

# 8192 registers give a standard error of 1.2% in at most 8 KB.
_HLL_LOG_REGISTERS = 13

# Each Bloom filter block has four 64-bit words, and a key sets two bits per word. At 16 keys per
# block, this costs 2.5 bytes per key (including the block ID) for a 0.2% false positive rate.
_FILTER_WORDS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 16


def link_sketches(history: DataFrame) -> DataFrame:
    """Compute `row_count` and a HyperLogLog sketch of `links` per district and month."""
    return (
        with_link_key(history.filter("upload_date IS NOT NULL"))
        .fillna(NONE, "district")
        .groupBy(
            "district", F.expr("date_format(date(upload_date), 'yyyy-MM') AS month")
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64(link_key), {_HLL_LOG_REGISTERS}) AS links"
            ),
        )
    )


def estimate_distinct_links(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct link counts by district and month, with totals."""
    return (
        sketches.cube("district", "month")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(links)) AS link_estimate"),
        )
        .fillna(ALL)
    )


def estimate_price_quantiles(
    history: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate price per m² quantiles by district and quarter, with rank error <= 1/`accuracy`."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        with_price_per_m2(history.dropna(subset=["district", "upload_date"]))
        .groupBy("district", F.expr("trunc(date(upload_date), 'quarter') AS quarter"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"percentile_approx(price_per_m2, array({probabilities}), {accuracy}) AS quantiles"
            ),
        )
        .selectExpr("*", "posexplode(quantiles) AS (pos, price_per_m2)")
        .selectExpr(
            "district",
            "quarter",
            f"array({', '.join(map(str, percentiles))})[pos] AS percent",
            "row_count",
            "price_per_m2",
        )
    )


def find_frequent_links(history: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return links making up at least `min_support` of all rows, with their count and the total.

    A frequent-items pass yields at most 2/`min_support` candidates with no false negatives. A
    second pass counts only those candidates. Neither pass shuffles the other links.
    """
    links = with_link_key(history).select("link_key")
    candidates = links.freqItems(["link_key"], min_support / 2).selectExpr(
        "explode(link_key_freqItems) AS candidate"
    )
    return (
        links.join(F.broadcast(candidates), F.expr("link_key = candidate"), "left")
        .groupBy("candidate")
        .count()
        .selectExpr(
            "candidate AS link_key",
            "count AS row_estimate",
            "sum(count) OVER () AS total_rows",
        )
        .filter(
            f"link_key IS NOT NULL AND row_estimate >= {min_support}BD * total_rows"
        )
    )


def _add_bloom_positions(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Add the Bloom filter `block` and per-word bitmasks for each `link_key`."""
    masks = (
        f"shiftleft(1L, int(shiftright(_hash, {12 * i}) & 63))"
        f" | shiftleft(1L, int(shiftright(_hash, {12 * i + 6}) & 63)) AS {word}_bits"
        for i, word in enumerate(_FILTER_WORDS)
    )
    return keys.selectExpr("*", "xxhash64(link_key) AS _hash").selectExpr(
        "*", f"pmod(xxhash64(_hash), {num_blocks}) AS block", *masks
    )


def link_filter(history: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the link keys in history, with one row per block.

    The filter grows with history, so it stays distributed: it is built with an aggregation and
    probed with a join.
    """
    keys = with_link_key(history).select("link_key")
    num_blocks = (
        keys.selectExpr("approx_count_distinct(link_key)").first()[0] // _KEYS_PER_BLOCK
        + 1
    )
    return (
        _add_bloom_positions(keys, num_blocks)
        .groupBy("block")
        .agg(*(F.expr(f"bit_or({word}_bits) AS {word}") for word in _FILTER_WORDS))
        .selectExpr("*", f"{num_blocks}L AS block_count")
    )


def screen_links(staged: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return `row_count` and `maybe_known` per staged link key; false means definitely new."""
    first_block = bloom_filter.select("block_count").first()
    keys = (
        with_link_key(staged).groupBy("link_key").agg(F.expr("count(*) AS row_count"))
    )
    probes = _add_bloom_positions(keys, first_block.block_count if first_block else 1)
    all_bits_set = " AND ".join(
        f"({word} & {word}_bits) = {word}_bits" for word in _FILTER_WORDS
    )
    return join_per_key(probes, bloom_filter, ["block"], "left").selectExpr(
        "link_key", "row_count", f"({all_bits_set}) IS TRUE AS maybe_known"
    )

"""Per-key aggregations and joins that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.sources.workspace import materialize

_BLOOM_FILTER_WORDS = 2**20
_BITMAP_WORDS = 2**22


def _digest(keys: Sequence[str]) -> Column:
    return F.expr(f"xxhash64({', '.join(keys)})")


def aggregate_per_key(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimised for sort-based aggregates over structs or strings.

    Spark's sort prefix is the key's first eight bytes, which are `https://` for every link.
    Grouping by a hash of the keys first lets the prefix resolve most comparisons.
    """
    grouped = df.withColumn("_digest", _digest(keys)).groupBy("_digest", *keys)
    return grouped.agg(*map(F.expr, agg_exprs)).drop("_digest")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each key's maximum row by the `order` columns, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    fields = ", ".join(dict.fromkeys([*order, *keep]))
    max_rows = aggregate_per_key(df, keys, f"max(struct({fields})) AS _best")
    return max_rows.selectExpr(*keys, "_best.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return each key's top `limit` rows by an ORDER BY clause, with a 1-based rank in `place`.

    Spark pushes limits of up to 1000 down into each task, before the shuffle.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS place"
    )
    return df.selectExpr("*", rank_expr).filter(f"place <= {limit}")


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution broadcasts `lookup_df` if it is small at runtime, and otherwise
    splits the skewed partitions of `df`. Splitting requires both sides to come directly from
    the join's own shuffle, which Spark skips for a side already aggregated by the same keys.
    Adding a hash to the join keys forces that shuffle.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    key_hash = _digest(keys)
    sides = df.withColumn("_digest", key_hash), lookup_df.withColumn(
        "_digest", key_hash
    )
    return sides[0].join(sides[1], ["_digest", *keys], how).drop("_digest")


def bitmap_semi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_words: int = _BITMAP_WORDS,
) -> DataFrame:
    """Semi join wide rows with an integer `id` via `join_per_key`, without shuffling full rows.

    Only keys and ids are shuffled. Matching ids are packed into a bitmap of 64-bit words, which
    is broadcast to filter a second scan of `df`. Falls back to joining full rows if the bitmap
    exceeds `max_words` words, or if a matched and an unmatched row share an id.
    """
    word_index = F.expr("shiftright(nvl(id, 0L), 6) AS _word")
    bit_mask = "shiftleft(1L, int(nvl(id, 0L) & 63))"
    # Spark greatly underestimates the size of long string keys and would otherwise broadcast a
    # large `lookup_df`.
    lookup_keys = lookup_df.selectExpr(*keys, "true AS _is_wanted").hint("merge")
    bitmap = materialize(
        join_per_key(df.select("id", *keys), lookup_keys, keys, "left")
        .groupBy(word_index)
        .agg(
            F.expr(f"bit_or(if(_is_wanted, {bit_mask}, 0)) AS _kept"),
            F.expr(f"bit_or(if(_is_wanted, 0, {bit_mask})) AS _dropped"),
        )
        .filter("_kept <> 0")
    )
    num_words, is_ambiguous = bitmap.selectExpr(
        "count(*)", "any((_kept & _dropped) <> 0)"
    ).first()
    if is_ambiguous or num_words > max_words:
        return join_per_key(df, lookup_keys, keys, "left_semi").select(*df.columns)
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return joined.filter(f"(_kept & {bit_mask}) <> 0").select(*df.columns)


def flag_bloom_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `may_be_wanted`, which is false only if the row's keys are absent from `lookup_df`.

    Use it to prune large rows before a join without shuffling them. The Bloom filter is
    broadcast and capped at `_BLOOM_FILTER_WORDS` rows; its false positive rate rises as it fills.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash}, {_BLOOM_FILTER_WORDS}) AS _word")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 38, 44)
    )
    bloom_filter = lookup_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return (
        df.select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .withColumn(
            "may_be_wanted", F.expr(f"((_bits & ({bit_mask})) = ({bit_mask})) IS TRUE")
        )
        .drop("_word", "_bits")
    )

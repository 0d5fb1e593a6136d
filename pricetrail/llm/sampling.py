"""Bounded-size sampling and top-k selection for large tables.

A plain `orderBy().limit(n)` collects n rows from every partition on one node. Both functions
here filter by a threshold first, so only about the requested number of rows is transferred.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.sources.workspace import materialize

_SAMPLING_MARGIN = 2


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows deterministically, using a hash of their content."""
    uniform_hash = F.xxhash64(*df.columns) / float(2**64) + 0.5
    fraction = _SAMPLING_MARGIN * size / max(df.count(), 1)
    return (
        df.filter(uniform_hash <= fraction)
        .distinct()
        .orderBy(uniform_hash, *df.columns)
        .limit(size)
    )


def most_frequent_values(value_counts: DataFrame, size: int) -> list[str]:
    """Return the top `size` values in (value, uses) rows by total uses, breaking ties by value."""
    totals = materialize(value_counts.groupBy("value").agg(F.sum("uses").alias("uses")))
    min_count = (
        totals.groupBy("uses")
        .agg(F.expr("sum(count(*)) OVER (ORDER BY uses DESC) - count(*) AS commoner"))
        .filter(F.col("commoner") < size)
        .agg(F.min("uses"))
    )
    top = (
        totals.filter(F.col("uses") >= min_count.scalar())
        .orderBy(F.desc("uses"), "value")
        .limit(size)
    )
    return [row.value for row in top.collect()]

"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.keyed import join_per_key
from pricetrail.sources.workspace import materialize

# Adjacent bins differ by 0.05%, so each holds a small fraction of its group's distinct values.
_BINS_PER_LOG = 2000


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `row_count` and `median` of each group's non-null values. Keys must not be null.

    Spark's built-in `median` collects a group's values in one task. This uses a histogram to
    find the bins containing the median and sorts only their distinct values. The input is
    scanned twice, so checkpoint it first if it is expensive to compute.
    """
    partition_cols = ", ".join(keys)
    binned = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys,
        f"{value_col} AS value",
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BINS_PER_LOG}) AS bin",
    )
    contains_median = (
        "before < row_count DIV 2 + 1 AND before + count >= (row_count + 1) DIV 2"
    )
    median_bins = materialize(
        binned.groupBy(*keys, "bin")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {partition_cols} ORDER BY bin) - count AS before",
            f"sum(count) OVER (PARTITION BY {partition_cols}) AS row_count",
        )
        .filter(contains_median)
        .drop("count")
    )
    offset_in_bin = (
        f"sum(count) OVER (PARTITION BY {partition_cols}, bin ORDER BY value) - count"
    )
    return (
        join_per_key(binned, median_bins, [*keys, "bin"])
        .groupBy(*keys, "bin", "before", "row_count", "value")
        .count()
        .withColumn("before", F.expr(f"before + {offset_in_bin}"))
        .filter(contains_median)
        .groupBy(*keys, "row_count")
        .agg(F.expr("(min(value) + max(value)) / 2 AS median"))
    )

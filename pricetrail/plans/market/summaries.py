"""Approximate queries over history, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import sketches
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import write_table
from pricetrail.sources.workspace import new_scratch_path


def approx_distinct_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stored offers by district and month, with totals.

    The sketches are saved, and all estimates are computed from them without rescanning history.
    """
    hll_sketches = sketches.link_sketches(read_input(spark, data_dir, "offer_history"))
    table = write_table(
        hll_sketches, output_dir or new_scratch_path(spark, "link-sketches")
    )
    return sketches.estimate_distinct_links(table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price-per-m² quantiles by district and quarter, over all price versions."""
    return sketches.estimate_price_quantiles(
        read_input(spark, data_dir, "offer_history")
    )


def approx_busiest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter links that skew history because every run reinserts them."""
    return sketches.find_frequent_links(read_input(spark, data_dir, "offer_history"))


def known_link_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of history and use it to flag staged links that are definitely new."""
    bloom_filter = sketches.link_filter(read_input(spark, data_dir, "offer_history"))
    table = write_table(
        bloom_filter, output_dir or new_scratch_path(spark, "link-filter")
    )
    return sketches.screen_links(
        read_input(spark, data_dir, "offer_staging"), table.read()
    )

"""Jobs and queries that track offer versions, edits and time on the market."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import history, profiles, runs
from pricetrail.operators.validation import union_offer_records
from pricetrail.sources.inputs import read_input
from pricetrail.sources.publications import PublishedDataset
from pricetrail.sources.workspace import new_scratch_path


def run_history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str
) -> PublishedDataset:
    """Publish deduplicated history to `output_dir/current`, partitioned by month."""
    deduplicated = history.deduplicate_history(
        read_input(spark, data_dir, "offer_history")
    ).selectExpr(
        "*", "nvl(date_format(date(upload_date), 'yyyy-MM'), 'undated') AS upload_month"
    )
    dataset = PublishedDataset(
        spark, output_dir, dict(deduplicated.dtypes), ["upload_month"]
    )
    # Rebalance so small partitions get one file and large ones are split into evenly sized files.
    dataset.publish(deduplicated.hint("rebalance", "upload_month"))
    return dataset


def offer_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted, month-partitioned copy of history without duplicates from reloads."""
    return run_history_compaction(
        spark, data_dir, new_scratch_path(spark, "compact-history")
    ).read()


def latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history rows for each link, including ties."""
    return history.latest_offers(read_input(spark, data_dir, "offer_history"))


def offer_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load dates, row count and price range of each link in history."""
    return history.summarize_links(read_input(spark, data_dir, "offer_history"))


def offer_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each link's prices, with the size of each change."""
    return history.build_price_intervals(read_input(spark, data_dir, "offer_history"))


def offer_unrecorded_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits to staged offers that history will not capture because the price is unchanged."""
    return history.find_unrecorded_edits(
        read_input(spark, data_dir, "offer_staging"),
        read_input(spark, data_dir, "offer_history"),
    )


def top_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 offers per district with the largest price drop since they were first loaded."""
    return history.price_cuts(read_input(spark, data_dir, "offer_history"))


def offer_run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and removed offers between consecutive runs."""
    return runs.churn(read_input(spark, data_dir, "offer_batches"))


def offer_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each pending run's fields and their drift from the prior run to catch parse errors."""
    return profiles.profile_runs(read_input(spark, data_dir, "offer_batches"))


def offer_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's time on the market as spans of consecutive runs in which it was listed."""
    return runs.listing_spells(read_input(spark, data_dir, "offer_batches"))


def offer_records_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all offer records from history, staging and pending runs."""
    tables = {
        "history": "offer_history",
        "staging": "offer_staging",
        "batch": "offer_batches",
    }
    return union_offer_records(
        {source: read_input(spark, data_dir, name) for source, name in tables.items()}
    )

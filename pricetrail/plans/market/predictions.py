"""Queries that train a housing market model and apply it in the same run."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import anomalies, market_type, price_cuts, prices, segments
from pricetrail.sources.inputs import read_input
from pricetrail.sources.tables import write_table
from pricetrail.sources.workspace import new_scratch_path


def offer_price_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then predict a fair asking price for each staged offer."""
    staged = read_input(spark, data_dir, "offer_staging")
    model_dir = model_dir or new_scratch_path(spark, "price-model")
    saved_model = prices.train(
        read_input(spark, data_dir, "offer_history"), staged, model_dir
    )
    return prices.predict(
        prices.load(spark, saved_model) if saved_model else None, staged
    )


def price_cut_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent link's probability of a price cut within 30 days, as of first listing."""
    return price_cuts.predict_cuts(read_input(spark, data_dir, "offer_history"))


def market_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each staged offer is a new build, to impute missing market types."""
    return market_type.infer_market(
        read_input(spark, data_dir, "offer_staging"),
        read_input(spark, data_dir, "offer_history"),
    )


def offer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster current offers into eight segments by size, rooms, age and price; save centroids."""
    assignments = segments.assign_segments(read_input(spark, data_dir, "offer_history"))
    write_table(
        segments.describe_segments(assignments),
        output_dir or new_scratch_path(spark, "segments"),
    )
    return assignments.select("link_key", "id", "segment")


def offer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staged offers by anomaly score to detect parse errors and bait listings."""
    return anomalies.score_anomalies(
        read_input(spark, data_dir, "offer_staging"),
        read_input(spark, data_dir, "offer_history"),
    )

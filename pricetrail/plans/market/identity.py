"""Entity resolution for the flats, streets and boroughs in offer history."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import places
from pricetrail.operators.flats import cluster_flats
from pricetrail.sources.inputs import read_input


def same_flat_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster links that advertise the same flat across URL fragments, relistings and agencies."""
    return cluster_flats(read_input(spark, data_dir, "offer_history"))


def borough_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill boroughs that location parsing left empty, using offers on the same street."""
    return places.fill_boroughs(
        read_input(spark, data_dir, "offer_history"),
        read_input(spark, data_dir, "known_boroughs"),
    )


def street_name_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map inflected, abbreviated, capitalised and numbered street variants to a canonical name."""
    return places.canonicalize_streets(read_input(spark, data_dir, "offer_history"))

"""Queries for search criteria and matching offers."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.functions.numbers import price_per_m2
from pricetrail.operators import searches
from pricetrail.operators.history import get_current_offers
from pricetrail.operators.search_counts import match_searches
from pricetrail.sources.inputs import read_input

STANDARD_SEARCH = searches.OfferSearch(
    max_price=500_000,
    max_price_per_m2=10_000,
    min_surface=40,
    rooms=(2, 3),
    districts=(
        "Chrędorice",
        "Pónomice",
        "Żyrzodany",
        "Tręrzerowo",
        "Czozdinów",
        "Biwodice",
    ),
)


def offer_search(
    spark: SparkSession, data_dir: str, search: searches.OfferSearch = STANDARD_SEARCH
) -> DataFrame:
    """Return stored offers whose current version matches `search`, ignoring older versions."""
    columns = ("id", "link_adress", "district", "num_rooms", "surface", "price")
    current = get_current_offers(read_input(spark, data_dir, "offer_history"), columns)
    return searches.search_offers(current, search).select(
        *columns, price_per_m2().alias("price_per_m2")
    )


def search_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the criteria from each saved search URL."""
    return searches.parse_criteria(
        read_input(spark, data_dir, "saved_searches")
    ).selectExpr(
        "search_url",
        *searches.BOUND_PARAMETERS,
        *(
            f"nullif(array_join({name}, ','), '') AS {name}"
            for name in searches.LIST_PARAMETERS
        ),
    )


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's match count and cheapest offer in the latest run."""
    return match_searches(
        read_input(spark, data_dir, "saved_searches"),
        read_input(spark, data_dir, "offer_staging"),
        read_input(spark, data_dir, "known_boroughs"),
    )

"""Parse flat search criteria and evaluate them against offer tables instead of on the site."""

from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import urls

# Maps each criterion to a regex matching the decoded name of its URL query parameter.
BOUND_PARAMETERS = {
    "max_price": r"search\[filter_float_price:to\]",
    "max_price_per_m2": r"search\[filter_float_price_per_m:to\]",
    "min_surface": r"search\[filter_float_m:from\]",
}
LIST_PARAMETERS = {
    "rooms": r"search\[filter_enum_rooms_num\]\[\d+\]",
    "district_codes": r"locations\[\d+\]\[district_id\]",
}


@dataclass(frozen=True)
class OfferSearch:
    """Optional offer filters, combined with AND. Bounds are inclusive."""

    max_price: Decimal | int | None = None
    max_price_per_m2: Decimal | int | None = None
    min_surface: Decimal | int | None = None
    rooms: Collection[int] | None = None
    districts: Collection[str] | None = None


def search_offers(offers: DataFrame, search: OfferSearch) -> DataFrame:
    """Filter offers by `search`. Nulls and zero (unknown) prices fail any filter on that column."""
    price, surface = F.col("price"), F.col("surface")
    if search.max_price is not None:
        offers = offers.filter((price > 0) & (price <= search.max_price))
    if search.max_price_per_m2 is not None:
        offers = offers.filter(
            (price > 0) & (price <= surface * search.max_price_per_m2)
        )
    if search.min_surface is not None:
        offers = offers.filter(surface >= search.min_surface)
    if search.rooms is not None:
        offers = offers.filter(F.col("num_rooms").isin(*search.rooms))
    if search.districts is not None:
        offers = offers.filter(F.col("district").isin(*search.districts))
    return offers


def parse_criteria(searches: DataFrame) -> DataFrame:
    """Parse each distinct `search_url` into bounds and arrays of room counts and district codes."""
    return (
        searches.selectExpr("url AS search_url")
        .distinct()
        .withColumn("given", urls.parse_query_parameters("search_url"))
        .select(
            "search_url",
            *(
                urls.extract_last_amount("given", pattern).alias(column)
                for column, pattern in BOUND_PARAMETERS.items()
            ),
            *(
                urls.extract_distinct_integers("given", pattern).alias(column)
                for column, pattern in LIST_PARAMETERS.items()
            ),
        )
    )

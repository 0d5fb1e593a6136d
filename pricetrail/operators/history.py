"""Views of the append-only price history. Links are always compared by `link_key`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import link_key
from pricetrail.operators.keyed import (
    aggregate_per_key,
    max_row_per_key,
    join_per_key,
    bitmap_semi_join,
    top_n_per_key,
)
from pricetrail.operators.timelines import add_timeline_columns
from pricetrail.schemas import OFFER_VALUE_SCHEMA, OFFER_SCHEMA

# Fields that a seller can edit without triggering a new history row.
EDITABLE_FIELDS = (
    "surface",
    "num_rooms",
    "rent",
    "finishing_state",
    "available_from",
    "street",
    "offer_title",
)

DATED_AND_PRICED = "price > 0 AND upload_date IS NOT NULL"


def with_link_key(offers: DataFrame) -> DataFrame:
    """Add the `link_key` column."""
    return offers.withColumn("link_key", link_key())


def get_link_keys(history: DataFrame) -> DataFrame:
    """Return the distinct link keys in the history."""
    return with_link_key(history).select("link_key").distinct()


def latest_upload(history: DataFrame) -> DataFrame:
    """Return the latest `upload_date` for each link key."""
    return (
        with_link_key(history)
        .groupBy("link_key")
        .agg(F.expr("max(upload_date) AS upload_date"))
    )


def latest_offers(history: DataFrame) -> DataFrame:
    """Return the rows at each link's latest date, including ties and excluding null dates."""
    latest = bitmap_semi_join(
        with_link_key(history), latest_upload(history), ("link_key", "upload_date")
    )
    return latest.selectExpr(*history.columns)


def get_current_offers(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest row for each `link_key`.

    Null dates sort as oldest, and ties are broken by the highest id.
    """
    return max_row_per_key(
        with_link_key(history), ["link_key"], ("upload_date", "id"), columns
    )


def summarize_links(history: DataFrame) -> DataFrame:
    """Return each link's row, URL variant, run and price counts, and its date and price ranges."""
    return (
        with_link_key(history)
        .selectExpr("*", "if(price > 0, price, NULL) AS known_price")
        .groupBy("link_key")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT link_adress) AS spelling_count"),
            F.expr("count(DISTINCT upload_date) AS run_count"),
            F.expr("min(upload_date) AS first_upload"),
            F.expr("max(upload_date) AS latest_upload"),
            F.expr("count(DISTINCT known_price) AS price_count"),
            F.expr("min(known_price) AS min_price"),
            F.expr("max(known_price) AS max_price"),
        )
    )


def build_price_intervals(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 price intervals for each link, using its lowest price in each run.

    Rows are first aggregated by link and run, so timeline length is bounded by the run count.
    """
    prices = (
        with_link_key(history.filter(DATED_AND_PRICED))
        .groupBy("link_key", "upload_date")
        .agg(F.expr("min(price) AS price"))
    )
    return add_timeline_columns(
        prices, "link_key", "upload_date", "price", skip_repeats=True
    ).selectExpr(
        "link_key",
        "int(position) AS version",
        "price",
        "upload_date AS valid_from",
        "next_time AS valid_to",
        "previous_value AS previous_price",
        "double(price - previous_value) / double(previous_value) AS change_ratio",
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest id and a `copies` count."""
    return (
        history.groupBy(*OFFER_VALUE_SCHEMA)
        .agg(F.expr("min(id) AS id"), F.expr("count(*) AS copies"))
        .selectExpr(*OFFER_SCHEMA, "copies")
    )


def find_unrecorded_edits(
    staged: DataFrame, history: DataFrame, fields: Sequence[str] = EDITABLE_FIELDS
) -> DataFrame:
    """Return field-level changes between staged and current rows with the same link and price."""
    join_keys = ("link_key", "price")
    struct_expr = f"struct(id, {', '.join(fields)})"
    staged_offers = with_link_key(staged).selectExpr(
        *join_keys, f"{struct_expr} AS new"
    )
    current_offers = get_current_offers(history, ("price", *fields)).selectExpr(
        *join_keys, f"{struct_expr} AS old"
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in fields
    )
    return (
        join_per_key(staged_offers, current_offers, join_keys)
        .selectExpr(
            "*", f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)"
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "new.id AS staging_id",
            "field",
            "old.id AS history_id",
            "old_value",
            "new_value",
        )
    )


def price_cuts(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return each district's top `limit` links by relative drop from first to last price."""
    first_and_last = aggregate_per_key(
        with_link_key(history.filter(DATED_AND_PRICED)),
        ["link_key"],
        "min(struct(upload_date, id, price)) AS earliest",
        "max(struct(upload_date, id, price, district)) AS latest",
    )
    # Cast the numerator to a higher precision so that the quotient is rounded only once.
    cut_ratio = "CAST(first_price - last_price AS decimal(22,12)) / first_price"
    cuts = (
        first_and_last.filter("latest.upload_date > earliest.upload_date")
        .selectExpr(
            "link_key",
            "latest.district",
            "earliest.price AS first_price",
            "latest.price AS last_price",
        )
        .filter("last_price < first_price AND district IS NOT NULL")
        .selectExpr("*", f"CAST({cut_ratio} AS decimal(7,6)) AS cut_share")
    )
    return top_n_per_key(cuts, ["district"], "cut_share DESC, link_key", limit).select(
        "district", "place", "link_key", "first_price", "last_price", "cut_share"
    )

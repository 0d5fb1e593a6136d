"""Convert raw extracts to typed offers, entirely in the JVM and without shuffling the offers."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import location, numbers
from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.functions.text import strip_text
from pricetrail.schemas import OFFER_VALUE_SCHEMA
from pricetrail.settings import ATTRIBUTE_LABELS

_INTEGER_COLUMNS = ("num_rooms", "year_built", "num_building_floors")


def add_canonical_columns(
    extracts: DataFrame, labels: Mapping[str, str] = ATTRIBUTE_LABELS
) -> DataFrame:
    """Add a column with the trimmed last value of each known label. Unknown labels are ignored."""
    attr_labels = F.col("_labels")
    attr_values = F.col("_values")
    columns = {
        column: strip_text(
            F.get(attr_values, F.array_position(attr_labels, label).cast("int"))
        )
        for column, label in labels.items()
    }
    # `array_position` returns 0 for a missing label, so prepend a null value at index 0.
    return (
        extracts.selectExpr(
            "*",
            "reverse(attrs.attr_label) AS _labels",
            "array_prepend(reverse(attrs.attr_value), string(NULL)) AS _values",
        )
        .withColumns(columns)
        .drop("_labels", "_values")
    )


def parse_numeric_attributes(compat: bool = False) -> dict[str, Column]:
    """Return expressions parsing each numeric attribute from the string column of the same name."""
    return {
        "surface": numbers.parse_surface("surface", compat),
        "rent": numbers.parse_rent("rent", compat),
        **{column: numbers.first_integer(column) for column in _INTEGER_COLUMNS},
        "floor_num": numbers.parse_floor("floor_num"),
    }


def filter_locatable(extracts: DataFrame) -> DataFrame:
    """Filter to extracts with enough breadcrumbs to include a district and a title."""
    return extracts.filter(f"size(crumbs) >= {location.MIN_BREADCRUMBS}")


def parse_breadcrumb_location(extracts: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Add untrimmed `title`, `district`, `borough` and `street` columns parsed from breadcrumbs.

    `street_source` records where the street was found: 'crumbs', 'title' or 'none'.
    """
    borough_lookup = boroughs.selectExpr(
        "borough AS _trail_end", "true AS _is_borough"
    ).distinct()
    trail = F.col("_trail")
    return (
        extracts.withColumns(
            {
                "_trail": location.breadcrumb_trail("crumbs"),
                "title": location.last_breadcrumb("crumbs"),
            }
        )
        .withColumn("_trail_end", location.last_breadcrumb(trail))
        .join(borough_lookup, "_trail_end", "left")
        .withColumn(
            "_named",
            location.street_from_breadcrumbs(trail, F.isnotnull("_is_borough")),
        )
        .withColumn(
            "street",
            _fallback_if_empty("_named", location.street_from_title(F.col("title"))),
        )
        .withColumn("borough", location.infer_borough(trail, F.col("street")))
        .selectExpr(
            "* EXCEPT (_trail, _trail_end, _is_borough, _named)",
            f"get(_trail, {location.DISTRICT_INDEX}) AS district",
            "if(_named <> '', 'crumbs', if(street <> '', 'title', 'none')) AS street_source",
        )
    )


def locate(extracts: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Apply `parse_breadcrumb_location`, falling back to the description for a missing street.

    The fallback doesn't affect the borough. The borough, district and title are trimmed; the
    street is left raw for `clean_street`.
    """
    fallback_street = location.street_from_description("paragraphs")["street"]
    source_expr = (
        "if(street_source = 'none' AND street <> '', 'description', street_source)"
    )
    return (
        parse_breadcrumb_location(extracts, boroughs)
        .withColumn(
            "street",
            _fallback_if_empty("street", F.coalesce(fallback_street, F.lit(""))),
        )
        .withColumns(
            {
                "street_source": F.expr(source_expr),
                **{name: strip_text(name) for name in ("title", "district", "borough")},
            }
        )
    )


def _fallback_if_empty(column: str, fallback: Column) -> Column:
    return F.coalesce(F.expr(f"nullif({column}, '')"), fallback)


def add_upload_date(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set every row's `upload_date` to `run_time`, which is passed in so retries are idempotent."""
    return df.withColumn("upload_date", timestamp_ntz_literal(run_time))


def assemble_offers(
    extracts: DataFrame,
    boroughs: DataFrame,
    labels: Mapping[str, str] = ATTRIBUTE_LABELS,
    compat: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns and the 21 offer columns. `extracts` must have `upload_date`.

    Missing attributes are null, unknown prices are 0, and unknown streets or boroughs are empty.
    Values are not yet validated against the offer table constraints.
    """
    derived_cols = {
        "link_adress": F.col("url"),
        "offer_title": F.col("title"),
        "street": location.clean_street("street", compat),
        "price": numbers.parse_price("price_labels", compat),
    }
    return (
        add_canonical_columns(
            locate(extracts, boroughs), {**ATTRIBUTE_LABELS, **labels}
        )
        .withColumns({**parse_numeric_attributes(compat), **derived_cols})
        .selectExpr(*keep, *OFFER_VALUE_SCHEMA)
    )


def find_legacy_mismatches(extracts: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return current and legacy values as strings for each extract `field` where they differ."""
    parsers = {
        "price": (numbers.parse_price, "price_labels"),
        "surface": (numbers.parse_surface, "surface"),
        "rent": (numbers.parse_rent, "rent"),
        "street": (location.clean_street, "street"),
    }
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            parse(source_col).cast("string").alias("value"),
            parse(source_col, compat=True).cast("string").alias("legacy_value"),
        )
        for field, (parse, source_col) in parsers.items()
    )
    return (
        add_canonical_columns(locate(extracts, boroughs))
        .select("fetch_id", "url", F.inline(F.array(*comparisons)))
        .filter("value IS DISTINCT FROM legacy_value")
    )

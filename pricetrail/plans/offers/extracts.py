"""The extract cleaning job, and queries for its individual steps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions import location, numbers
from pricetrail.functions.text import strip_text
from pricetrail.operators import offer_cleaning, offer_pages
from pricetrail.settings import ATTRIBUTE_LABELS
from pricetrail.sources.inputs import read_for_parsing, read_input
from pricetrail.sources.tables import Table, write_table
from pricetrail.sources.workspace import new_scratch_path, run_concurrently


def run_extract_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    labels: Mapping[str, str] = ATTRIBUTE_LABELS,
    compat: bool = False,
) -> Table:
    """Write valid extracts as typed `offers` and quarantine the rest in `rejected_extracts`."""
    extracts = read_for_parsing(spark, data_dir, "offer_extracts")
    accepted, rejected = offer_pages.split_rejects(extracts)
    timestamped = accepted.withColumns(
        {"url": strip_text("url"), "upload_date": F.col("run_ts")}
    )
    boroughs = read_input(spark, data_dir, "known_boroughs")
    offers = offer_cleaning.assemble_offers(
        timestamped, boroughs, labels, compat, ["fetch_id"]
    )
    table, _ = run_concurrently(
        spark,
        lambda: write_table(offers, f"{output_dir}/offers"),
        lambda: write_table(rejected, f"{output_dir}/rejected_extracts"),
    )
    return table


def offer_extract_cleaning(
    spark: SparkSession, data_dir: str, compat: bool = False
) -> DataFrame:
    """Convert extracted page text into wide, typed rows with the offer tables' column names."""
    output_dir = new_scratch_path(spark, "extract-cleaning")
    return run_extract_cleaning(spark, data_dir, output_dir, compat=compat).read()


def offer_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attribute labels used on the site to detect new ones."""
    return offer_pages.summarize_label_drift(
        read_input(spark, data_dir, "offer_extracts")
    )


def offer_price_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extract's price with both the current and legacy rules."""
    return read_input(spark, data_dir, "offer_extracts").select(
        "fetch_id",
        numbers.parse_price("price_labels").alias("price"),
        numbers.parse_price("price_labels", compat=True).alias("price_compat"),
    )


def offer_number_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse area, rent, rooms, year and floors as numbers, plus the legacy area and rent values."""
    raw_attributes = offer_cleaning.add_canonical_columns(
        read_input(spark, data_dir, "offer_extracts")
    )
    legacy_columns = {
        "surface_compat": numbers.parse_surface("surface", compat=True),
        "rent_compat": numbers.parse_rent("rent", compat=True),
    }
    return raw_attributes.withColumns(
        {**offer_cleaning.parse_numeric_attributes(), **legacy_columns}
    ).selectExpr(
        "fetch_id",
        "surface",
        "surface_compat",
        "rent",
        "rent_compat",
        "num_rooms",
        "year_built",
        "num_building_floors",
        "floor_num",
    )


def offer_crumb_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the district, borough and raw street from the breadcrumbs and title."""
    return offer_cleaning.parse_breadcrumb_location(
        offer_cleaning.filter_locatable(read_input(spark, data_dir, "offer_extracts")),
        read_input(spark, data_dir, "known_boroughs"),
    ).select("fetch_id", "title", "district", "borough", "street")


def offer_description_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the street from each description, with the matching rule and paragraph position."""
    extracts = read_for_parsing(spark, data_dir, "offer_extracts")
    return extracts.withColumn(
        "found", location.street_from_description("paragraphs")
    ).selectExpr(
        "fetch_id", "nvl(found.street, '') AS street", "found.rule", "found.pos"
    )


def offer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the location from breadcrumbs, then title, then description, and clean the street."""
    located = offer_cleaning.locate(
        offer_cleaning.filter_locatable(
            read_for_parsing(spark, data_dir, "offer_extracts")
        ),
        read_input(spark, data_dir, "known_boroughs"),
    )
    return located.select(
        "fetch_id",
        "district",
        "borough",
        location.clean_street("street").alias("street"),
        location.clean_street("street", compat=True).alias("street_compat"),
        "street_source",
    )


def legacy_rule_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values the legacy rules misparse. History loaded with those rules has the same errors."""
    accepted, _ = offer_pages.split_rejects(
        read_for_parsing(spark, data_dir, "offer_extracts")
    )
    boroughs = read_input(spark, data_dir, "known_boroughs")
    return offer_cleaning.find_legacy_mismatches(accepted, boroughs)

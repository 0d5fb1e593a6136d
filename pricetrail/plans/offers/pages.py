"""Validation and raw content extraction for stored offer pages."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import offer_pages
from pricetrail.settings import OfferLayout
from pricetrail.sources.inputs import read_for_parsing
from pricetrail.sources.tables import Table, write_table
from pricetrail.sources.workspace import new_scratch_path


def _load_extracts(
    spark: SparkSession, data_dir: str, layout: OfferLayout
) -> DataFrame:
    return offer_pages.extract_offers(
        read_for_parsing(spark, data_dir, "offer_pages"), layout
    )


def run_page_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    layout: OfferLayout = OfferLayout(),
) -> Table:
    """Write page validation results to `verdicts` and quarantine failures in `rejected_pages`."""
    validated = offer_pages.validate_pages(_load_extracts(spark, data_dir, layout))
    results_table = write_table(validated, f"{output_dir}/verdicts")
    rejected = (
        results_table.read()
        .filter("verdict <> 'ok'")
        .selectExpr("url", "verdict AS reason")
    )
    write_table(rejected, f"{output_dir}/rejected_pages")
    return results_table


def offer_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored page parses as an offer, or why not, to detect layout changes."""
    return run_page_check(spark, data_dir, new_scratch_path(spark, "page-check")).read()


def offer_page_attributes(
    spark: SparkSession, data_dir: str, layout: OfferLayout = OfferLayout()
) -> DataFrame:
    """Extract the labelled overview attributes from each stored page, including unknown labels."""
    return offer_pages.explode_offer_attributes(_load_extracts(spark, data_dir, layout))


def offer_page_texts(
    spark: SparkSession, data_dir: str, layout: OfferLayout = OfferLayout()
) -> DataFrame:
    """Extract the price labels, breadcrumbs and description paragraphs from each stored page."""
    return offer_pages.explode_offer_texts(_load_extracts(spark, data_dir, layout))

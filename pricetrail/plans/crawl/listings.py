"""Queries over listing pages: links, pagination chains and crawl status."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import crawl
from pricetrail.operators.keyed import join_per_key
from pricetrail.operators.pagination import follow_pagination
from pricetrail.settings import ListingLayout
from pricetrail.sources.inputs import read_for_parsing, read_input
from pricetrail.sources.tables import Table, write_table
from pricetrail.sources.workspace import materialize, new_scratch_path


def _load_listings(
    spark: SparkSession, data_dir: str, layout: ListingLayout
) -> DataFrame:
    return crawl.read_listings(
        read_for_parsing(spark, data_dir, "listing_pages"), layout
    )


def write_refetch_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    layout: ListingLayout = ListingLayout(),
) -> Table:
    """Write the URLs to refetch, overwriting any previous list."""
    refetch_urls = crawl.refetch_list(
        read_input(spark, data_dir, "saved_searches"),
        materialize(_load_listings(spark, data_dir, layout)),
        read_input(spark, data_dir, "offer_pages"),
    )
    return write_table(refetch_urls, output_dir)


def listing_next_links(
    spark: SparkSession, data_dir: str, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Return each listing page's next-page link and whether the target page has stored HTML."""
    fetched_pages = read_input(spark, data_dir, "listing_pages").filter(
        "html IS NOT NULL"
    )
    return join_per_key(
        crawl.get_pagination_edges(_load_listings(spark, data_dir, layout)),
        fetched_pages.selectExpr("url AS next_url", "true AS usable"),
        ["next_url"],
        "left",
    ).selectExpr(
        "url", "next_url", "nvl2(next_url, usable IS NOT NULL, NULL) AS next_stored"
    )


def listing_offer_links(
    spark: SparkSession, data_dir: str, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Return the non-promoted offer links on each listing page, in page order."""
    return crawl.offer_links(_load_listings(spark, data_dir, layout))


def pagination_walk(
    spark: SparkSession, data_dir: str, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Follow each saved search's pagination to the end and return the pages visited."""
    edges = crawl.get_pagination_edges(_load_listings(spark, data_dir, layout))
    return follow_pagination(read_input(spark, data_dir, "saved_searches"), edges)


def crawl_outcomes(
    spark: SparkSession, data_dir: str, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Summarize the crawl depth, results and stop reason for each saved search."""
    listings = materialize(_load_listings(spark, data_dir, layout))
    return crawl.summarize_crawls(
        read_input(spark, data_dir, "saved_searches"), listings
    )


def crawl_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that must be refetched to complete an interrupted or failed crawl."""
    return write_refetch_list(
        spark, data_dir, new_scratch_path(spark, "refetch-list")
    ).read()


def promoted_offer_exposure(
    spark: SparkSession, data_dir: str, layout: ListingLayout = ListingLayout()
) -> DataFrame:
    """Return the offers skipped as promoted cards, identifying those that appear nowhere else."""
    return crawl.promoted_exposure(
        read_for_parsing(spark, data_dir, "listing_pages"), layout
    )

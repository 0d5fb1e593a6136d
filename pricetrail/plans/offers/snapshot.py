"""Offer snapshot job: parse the listing and offer pages of saved searches into typed offers."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import crawl, offer_cleaning, offer_pages
from pricetrail.operators.keyed import join_per_key
from pricetrail.schemas import OFFER_VALUE_SCHEMA
from pricetrail.settings import ListingLayout, OfferLayout
from pricetrail.sources.inputs import read_for_parsing, read_input
from pricetrail.sources.tables import Table, write_table
from pricetrail.sources.workspace import (
    cached,
    materialize,
    new_scratch_path,
    run_concurrently,
)

DEFAULT_RUN_TIME = datetime(2021, 9, 22, 8)

_OCCURRENCE_KEYS = ("search_url", "page_no", "pos")


@dataclass(frozen=True)
class SnapshotSettings:
    """Page parsing settings. `compat` enables the legacy parsing rules."""

    listing: ListingLayout = ListingLayout()
    offer: OfferLayout = OfferLayout()
    compat: bool = False


class Snapshot(NamedTuple):
    """Snapshot output tables. Each occurrence of a listed link is in exactly one of them."""

    offers: Table
    skipped_links: Table


def run_offer_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_time: datetime,
    settings: SnapshotSettings = SnapshotSettings(),
) -> Snapshot:
    """Write listed offers to `snapshot`, and skipped links with their reason to `skipped_links`.

    Each page is parsed once, before the join, regardless of how many searches list it.
    """
    links_df, offers_df = run_concurrently(
        spark,
        lambda: _load_listed_links(spark, data_dir, settings),
        lambda: _load_page_offers(spark, data_dir, run_time, settings),
    )
    with cached(
        join_per_key(links_df, offers_df, ["link_adress"], "left")
    ) as joined_df:
        valid_df = joined_df.filter("reason = 'ok'").selectExpr(
            *_OCCURRENCE_KEYS, *OFFER_VALUE_SCHEMA
        )
        skipped_df = joined_df.filter("reason IS DISTINCT FROM 'ok'").selectExpr(
            *_OCCURRENCE_KEYS, "link_adress", "nvl(reason, 'missing') AS reason"
        )
        # Write sequentially: concurrent writes would each run the join to populate the cache.
        return Snapshot(
            write_table(valid_df, f"{output_dir}/snapshot"),
            write_table(skipped_df, f"{output_dir}/skipped_links"),
        )


def _load_listed_links(
    spark: SparkSession, data_dir: str, settings: SnapshotSettings
) -> DataFrame:
    pages_df = read_for_parsing(spark, data_dir, "listing_pages").select("url", "html")
    listings_df = materialize(crawl.read_listings(pages_df, settings.listing))
    links_df = crawl.listed_offers(
        read_input(spark, data_dir, "saved_searches"), listings_df
    )
    return links_df.withColumnRenamed("link", "link_adress")


def _load_page_offers(
    spark: SparkSession, data_dir: str, run_time: datetime, settings: SnapshotSettings
) -> DataFrame:
    """Return one row per stored page. Offer columns are valid only when `reason` is 'ok'."""
    pages_df = read_for_parsing(spark, data_dir, "offer_pages").select("url", "html")
    extracts_df = offer_pages.extract_offers(pages_df, settings.offer)
    classified_df = extracts_df.withColumn("reason", offer_pages.verdict(extracts_df))
    offers_df = offer_cleaning.assemble_offers(
        offer_cleaning.add_upload_date(classified_df, run_time),
        read_input(spark, data_dir, "known_boroughs"),
        settings.offer.labels,
        settings.compat,
        keep=["reason"],
    )
    return materialize(offers_df)


def offer_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one typed row per occurrence of an offer in the saved search results."""
    output_dir = new_scratch_path(spark, "offer-snapshot")
    return run_offer_snapshot(spark, data_dir, output_dir, run_time).offers.read()


def offer_skipped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed links that have no offer in the snapshot, with the skip reason."""
    output_dir = new_scratch_path(spark, "offer-snapshot")
    return run_offer_snapshot(
        spark, data_dir, output_dir, DEFAULT_RUN_TIME
    ).skipped_links.read()

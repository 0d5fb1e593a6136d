"""Streaming jobs that monitor the crawl and data loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.crawl import read_listings
from pricetrail.operators.districts import NONE
from pricetrail.operators.keyed import join_per_key
from pricetrail.settings import ListingLayout, OfferLayout, QuoteSite
from pricetrail.sources.inputs import stream_for_parsing, stream_input
from pricetrail.sources.slices import PartitionedTable
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import checkpoint, new_scratch_path
from pricetrail.streaming.runner import run_stream

# Marker text expected in a valid page of each feed.
FEED_MARKERS = {
    "quote": QuoteSite.table_marker,
    "listing": ListingLayout.results_marker,
    "offer": OfferLayout.price_header.partition(".")[2],
}

_FETCH_SCHEMA = {"link": "string", "fetched_at": "timestamp_ntz"}
_LISTED_LINK_SCHEMA = {
    "listing_url": "string",
    "link": "string",
    "listed_at": "timestamp_ntz",
}
_MATCH_SCHEMA = {
    **_LISTED_LINK_SCHEMA,
    "fetched_at": "timestamp_ntz",
    "delay_seconds": "bigint",
}


def _stream_totals(totals: DataFrame, output_dir: str, every: str | None) -> Table:
    """Write a streaming aggregate to the `totals` table.

    The number of groups grows with time, not row count, and rows are partially aggregated before
    the shuffle. A few state partitions therefore suffice, and each batch can write the full result.
    """
    table = Table(totals.sparkSession, f"{output_dir}/totals", dict(totals.dtypes))
    run_stream(
        totals,
        table.replace,
        output_dir,
        every,
        output_mode="complete",
        state_partitions=8,
    )
    return table


def keep_district_activity(
    history: DataFrame, output_dir: str, every: str | None = None
) -> Table:
    """Aggregate a history stream into row counts and price per m2 by week and district."""
    priced_filter = "FILTER (WHERE price > 0 AND surface > 0)"
    weekly_totals = (
        history.filter("upload_date IS NOT NULL")
        .fillna(NONE, "district")
        .groupBy(F.expr("trunc(date(upload_date), 'week') AS week_start"), "district")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(price IS NULL OR price = 0) AS unpriced_count"),
            F.expr(
                f"double(sum(price) {priced_filter}) / double(sum(surface) {priced_filter}) AS price_per_m2"
            ),
        )
    )
    return _stream_totals(weekly_totals, output_dir, every)


def keep_fetch_health(
    feeds: Mapping[str, DataFrame],
    output_dir: str,
    markers: Mapping[str, str] = FEED_MARKERS,
    every: str | None = None,
) -> Table:
    """Count each feed's failed fetches, HTTP errors and pages missing the expected marker.

    Uses 30-minute windows that slide every 10 minutes. `alert` is true when these pages together
    exceed 20% of a window's pages.
    """

    def classify_pages(feed: str, pages: DataFrame) -> DataFrame:
        state = (
            F.when(F.isnull("html"), "failed")
            .when(F.expr("http_status >= 400"), "error")
            .when(~F.col("html").contains(markers[feed]), "unmarked")
        )
        return pages.select(
            F.lit(feed).alias("feed"), "fetched_at", state.alias("state")
        )

    windowed_counts = (
        reduce(DataFrame.union, (classify_pages(*feed) for feed in feeds.items()))
        .groupBy("feed", F.window("fetched_at", "30 minutes", "10 minutes"))
        .agg(
            F.expr("count(*) AS page_count"),
            F.expr("count_if(state = 'failed') AS failed_count"),
            F.expr("count_if(state = 'error') AS error_count"),
            F.expr("count_if(state = 'unmarked') AS unmarked_count"),
            F.expr("5 * count(state) > count(*) AS alert"),
        )
        .selectExpr("feed", "window.start AS period_start", "* EXCEPT (feed, window)")
    )
    return _stream_totals(windowed_counts, output_dir, every)


def stream_link_matches(
    listing_pages: DataFrame,
    offer_pages: DataFrame,
    output_dir: str,
    layout: ListingLayout = ListingLayout(),
    within_hours: int = 2,
    every: str | None = None,
) -> PartitionedTable:
    """Maintain `links`: each listed link, left-joined to its fetch within `within_hours`.

    A stream-stream outer join would need a watermark, drop late pages and delay its final rows.
    Instead, unmatched links are written immediately and updated when their fetch arrives.
    Links and fetches are partitioned by hour, and a batch accesses only the hours it can match.
    """
    spark = listing_pages.sparkSession
    fetches = PartitionedTable(
        spark,
        f"{output_dir}/fetches",
        _FETCH_SCHEMA,
        _hour("fetched_at"),
        appending=True,
    )
    links = PartitionedTable(
        spark, f"{output_dir}/links", _MATCH_SCHEMA, _hour("listed_at")
    )

    listed_df = read_listings(listing_pages, layout).selectExpr(
        "url AS listing_url",
        "explode(array_distinct(links)) AS link",
        "fetched_at AS listed_at",
    )
    fetched_df = offer_pages.filter("html IS NOT NULL").selectExpr(
        "url AS link", "fetched_at"
    )
    in_window = (
        f"fetched_at BETWEEN listed_at AND listed_at + INTERVAL {within_hours} HOURS"
    )
    delay_sql = (
        "bigint(CAST(fetched_at - listed_at AS INTERVAL SECOND)) AS delay_seconds"
    )
    hour_offsets = range(within_hours + 1)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = checkpoint(batch_df)
        new_fetches = batch_df.filter("listing_url IS NULL").select(*_FETCH_SCHEMA)
        new_links = batch_df.filter("listing_url IS NOT NULL").select(
            *_LISTED_LINK_SCHEMA
        )
        fetches.write_once(new_fetches, label)

        hours = {
            hour - offset
            for hour in fetches.slices_of(new_fetches)
            for offset in hour_offsets
        }
        hours |= links.slices_of(new_links)
        candidate_fetches = fetches.read(
            {hour + offset for hour in hours for offset in hour_offsets}
        )
        affected_links = new_links.union(links.read(hours).select(*_LISTED_LINK_SCHEMA))
        joined_df = join_per_key(
            affected_links, candidate_fetches, ["link"], "left"
        ).selectExpr(
            *_LISTED_LINK_SCHEMA, f"if({in_window}, fetched_at, NULL) AS fetched_at"
        )
        links.write_once(joined_df.selectExpr("*", delay_sql), label)

    events = listed_df.unionByName(fetched_df, allowMissingColumns=True)
    run_stream(events, write_batch, output_dir, every)
    return links


def _hour(timestamp_col: str) -> str:
    return f"unix_date(date({timestamp_col})) * 24 + hour({timestamp_col})"


def stream_district_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream offer history and return weekly row counts and price per m2 by district."""
    history = stream_input(spark, data_dir, "offer_history")
    output_dir = output_dir or new_scratch_path(spark, "activity-stream")
    return keep_district_activity(history, output_dir).read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect outages and layout changes in the three page feeds over sliding 30-minute windows."""
    feeds = {
        feed: stream_input(spark, data_dir, f"{feed}_pages") for feed in FEED_MARKERS
    }
    return keep_fetch_health(
        feeds, output_dir or new_scratch_path(spark, "health-stream")
    ).read()


def stream_link_fetch_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streamed listing links to offer fetches to identify links not fetched in time."""
    return stream_link_matches(
        stream_for_parsing(spark, data_dir, "listing_pages"),
        stream_input(spark, data_dir, "offer_pages"),
        output_dir or new_scratch_path(spark, "match-stream"),
    ).read()

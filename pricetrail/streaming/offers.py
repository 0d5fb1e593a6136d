"""Streaming jobs that update offers, price history and price alerts from pages and crawl runs."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import offer_cleaning, offer_pages
from pricetrail.operators.history import with_link_key
from pricetrail.operators.keyed import max_row_per_key
from pricetrail.plans.history.loading import load_backlog
from pricetrail.schemas import CLEANED_OFFER_SCHEMA
from pricetrail.settings import OfferLayout
from pricetrail.sources.inputs import read_input, stream_for_parsing, stream_input
from pricetrail.sources.offer_store import OfferStore
from pricetrail.sources.tables import Table
from pricetrail.sources.workspace import cached, new_scratch_path
from pricetrail.streaming.runner import run_stream

_LAST_PRICE_SCHEMA = {
    "link_key": "string",
    "upload_date": "timestamp_ntz",
    "price": "decimal(10,2)",
}
_ALERT_SCHEMA = {
    **_LAST_PRICE_SCHEMA,
    "previous_price": "decimal(10,2)",
    "previous_upload": "timestamp_ntz",
}


def stream_offers(
    pages: DataFrame,
    boroughs: DataFrame,
    output_dir: str,
    layout: OfferLayout = OfferLayout(),
    every: str | None = None,
) -> tuple[Table, Table]:
    """Parse streamed pages and append each to `offers`, or to `rejected_pages` with a reason."""
    spark = pages.sparkSession
    offers = Table(spark, f"{output_dir}/offers", CLEANED_OFFER_SCHEMA)
    rejects = Table(
        spark, f"{output_dir}/rejected_pages", {"url": "string", "reason": "string"}
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        renamed_df = batch_df.withColumnRenamed("fetched_at", "upload_date")
        with cached(offer_pages.extract_offers(renamed_df, layout)) as parsed_df:
            valid_df, rejected_df = offer_pages.split_rejects(parsed_df)
            rejects.append_once(rejected_df.select("url", "reason"), label)
            cleaned_df = offer_cleaning.assemble_offers(
                valid_df, boroughs, layout.labels
            )
            offers.append_once(cleaned_df, label)

    run_stream(pages, write_batch, output_dir, every)
    return offers, rejects


def stream_history(
    runs: DataFrame, store_dir: str, every: str | None = None
) -> OfferStore:
    """Load a stream of crawl runs into price history. Runs should arrive oldest first.

    The history tracks completed loads, so restarts and multiple runs per batch do not affect the
    result. Files of a run that arrive in a later batch are processed as an additional load.
    """
    store = OfferStore(runs.sparkSession, store_dir)
    run_stream(
        runs, lambda batch_df, _: load_backlog(store, batch_df), store_dir, every
    )
    return store


def keep_price_alerts(
    runs: DataFrame,
    output_dir: str,
    share: Decimal = Decimal("0.97"),
    every: str | None = None,
) -> Table:
    """Append to `alerts` when a link's lowest price in a run is at most `share` of its prior price.

    Runs must arrive complete and oldest first. `last_prices` retains every link indefinitely;
    each run is a full market snapshot, so rewriting the table costs about as much as the run.
    It is written after the alerts, so a replay computes uncommitted alerts from unchanged state.
    """
    alerts = Table(runs.sparkSession, f"{output_dir}/alerts", _ALERT_SCHEMA)
    last_prices = Table(
        runs.sparkSession, f"{output_dir}/last_prices", _LAST_PRICE_SCHEMA
    )
    link_window = "OVER (PARTITION BY link_key ORDER BY upload_date)"

    def write_batch(batch_df: DataFrame, label: str) -> None:
        prices = (
            with_link_key(batch_df)
            .withColumn(
                "price", F.expr(f"try_cast(price AS {_LAST_PRICE_SCHEMA['price']})")
            )
            .filter("link_key IS NOT NULL AND price > 0")
            .groupBy("link_key", "upload_date")
            .agg(F.expr("min(price) AS price"))
            .unionByName(last_prices.read())
        )
        price_drops = prices.selectExpr(
            "*",
            f"lag(price) {link_window} AS previous_price",
            f"lag(upload_date) {link_window} AS previous_upload",
        ).filter(f"price <= {share}BD * previous_price")
        alerts.append_once(price_drops, label)
        latest_df = max_row_per_key(
            prices, ["link_key"], ["upload_date"], keep=["price"]
        )
        last_prices.replace_once(latest_df, label)

    run_stream(runs, write_batch, output_dir, every)
    return alerts


def stream_offer_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a stream of offer pages into typed offer records."""
    offers, _ = stream_offers(
        stream_for_parsing(spark, data_dir, "offer_pages"),
        read_input(spark, data_dir, "known_boroughs"),
        output_dir or new_scratch_path(spark, "offer-stream"),
    )
    return offers.read()


def stream_offer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build price history from a stream of crawl runs, loading each exactly once."""
    runs = stream_input(spark, data_dir, "offer_batches")
    return stream_history(
        runs, output_dir or new_scratch_path(spark, "history-stream")
    ).history.read()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each offer whose price dropped at least 3% since it was last seen."""
    runs = stream_input(spark, data_dir, "offer_batches")
    return keep_price_alerts(
        runs, output_dir or new_scratch_path(spark, "alert-stream")
    ).read()

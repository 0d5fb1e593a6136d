"""Streaming jobs that ingest quotes and update their trailing averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.keyed import aggregate_per_key
from pricetrail.operators.quote_averages import DAILY_KEYS, rounded_mean
from pricetrail.operators.quote_pages import extract_quotes
from pricetrail.schemas import QUOTE_SCHEMA
from pricetrail.settings import HORIZONS, QuoteSite
from pricetrail.sources.inputs import stream_for_parsing, stream_input
from pricetrail.sources.slices import TRADE_MONTH, PartitionedTable, ticker_bucket_sql
from pricetrail.sources.workspace import checkpoint, new_scratch_path
from pricetrail.streaming.runner import run_stream

_DAILY_KEY_SCHEMA = {"ticker": "string", "trade_date": "date"}
_RECENT_DAYS_SCHEMA = {
    **_DAILY_KEY_SCHEMA,
    "close_sum": "decimal(38,4)",
    "close_count": "bigint",
    "last_loaded": "struct<loaded_at:timestamp_ntz,close_price:decimal(18,4)>",
}
_LATEST_AVERAGES_SCHEMA = {
    **_DAILY_KEY_SCHEMA,
    "close_price": "decimal(18,4)",
    **{f"avg_{months}m": "double" for months in HORIZONS},
}


def stream_distinct_quotes(
    pages: DataFrame,
    output_dir: str,
    site: QuoteSite = QuoteSite(),
    every: str | None = None,
) -> PartitionedTable:
    """Extract quotes from a stream of pages, deduplicate them and append them to `quotes`.

    Duplicates may arrive arbitrarily far apart. An anti-join against the table itself avoids
    keeping a second copy in a state store. Each batch reads only the months it contains.
    """
    table = PartitionedTable(
        pages.sparkSession,
        f"{output_dir}/quotes",
        QUOTE_SCHEMA,
        TRADE_MONTH,
        appending=True,
    )
    join_cond = F.expr(
        " AND ".join(f"arrived.{name} <=> known.{name}" for name in QUOTE_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = checkpoint(
            extract_quotes(batch_df, site).selectExpr(*QUOTE_SCHEMA).distinct()
        )
        existing_df = table.read(table.slices_of(incoming_df)).alias("known")
        table.write_once(
            incoming_df.alias("arrived").join(existing_df, join_cond, "left_anti"),
            label,
        )

    run_stream(pages, write_batch, output_dir, every)
    return table


def stream_latest_averages(
    quotes: DataFrame, output_dir: str, every: str | None = None, num_buckets: int = 32
) -> PartitionedTable:
    """Maintain `averages`: each ticker's latest trade date, close price and trailing averages.

    State is a table of daily totals covering the longest lookback window. A ticker's latest date
    only moves forward, so older days can safely be evicted. Each batch reads and writes only the
    buckets containing its tickers.
    """
    spark = quotes.sparkSession
    bucket_sql = ticker_bucket_sql(num_buckets)
    state = PartitionedTable(
        spark, f"{output_dir}/recent_days", _RECENT_DAYS_SCHEMA, bucket_sql
    )
    averages = PartitionedTable(
        spark, f"{output_dir}/averages", _LATEST_AVERAGES_SCHEMA, bucket_sql
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        affected_buckets = state.slices_of(batch_df)
        state.write_once(
            _merge_daily_totals(state.read(affected_buckets), batch_df), label
        )
        averages.write_once(
            _compute_latest_averages(state.read(affected_buckets)), label
        )

    run_stream(quotes, write_batch, output_dir, every)
    return averages


def _with_last_day(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.selectExpr(
        "*", "max(trade_date) OVER (PARTITION BY ticker) AS last_day"
    )


def _merge_daily_totals(daily_totals: DataFrame, quotes: DataFrame) -> DataFrame:
    incoming_df = quotes.selectExpr(
        *DAILY_KEYS,
        "close_price",
        "nvl2(close_price, 1, 0)",
        "nvl2(close_price, struct(loaded_at, close_price), NULL)",
    )
    merged_df = aggregate_per_key(
        daily_totals.union(incoming_df),
        DAILY_KEYS,
        "sum(close_sum) AS close_sum",
        "sum(close_count) AS close_count",
        "max(last_loaded) AS last_loaded",
    )
    retention_filter = f"trade_date >= add_months(last_day, -{max(HORIZONS)})"
    return _with_last_day(merged_df).filter(retention_filter).drop("last_day")


def _compute_latest_averages(daily_totals: DataFrame) -> DataFrame:
    avg_cols = []
    for months in HORIZONS:
        window_start = f"add_months(last_day, -{months})"
        date_filter = (
            f"FILTER (WHERE trade_date >= {window_start} AND trade_date < last_day)"
        )
        avg_col = rounded_mean(
            f"sum(close_sum) {date_filter}", f"sum(close_count) {date_filter}"
        )
        avg_cols.append(avg_col.alias(f"avg_{months}m"))
    close_col = F.expr("max_by(last_loaded.close_price, trade_date) AS close_price")
    latest_df = (
        _with_last_day(daily_totals)
        .groupBy("ticker", "last_day")
        .agg(close_col, *avg_cols)
    )
    return latest_df.withColumnRenamed("last_day", "trade_date")


def stream_quote_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of quote pages, deduplicating quotes across overlapping pages."""
    pages = stream_for_parsing(spark, data_dir, "quote_pages")
    return stream_distinct_quotes(
        pages, output_dir or new_scratch_path(spark, "quote-stream")
    ).read()


def stream_trailing_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each ticker's latest close and four trailing averages, regardless of arrival order."""
    quotes = stream_input(spark, data_dir, "daily_quotes")
    return stream_latest_averages(
        quotes, output_dir or new_scratch_path(spark, "average-stream")
    ).read()

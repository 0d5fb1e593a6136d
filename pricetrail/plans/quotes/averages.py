"""Trailing averages over the quote archive, and the signals derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import timestamp_ntz_literal
from pricetrail.operators import backtests, quote_averages, quote_signals
from pricetrail.settings import HORIZONS
from pricetrail.sources.inputs import read_input
from pricetrail.sources.slices import PartitionedTable, ticker_bucket_sql
from pricetrail.sources.workspace import new_scratch_path

INITIAL_LOAD_CUTOFF = datetime(2021, 7, 1)


def average_table(
    spark: SparkSession, path: str, num_buckets: int = 8
) -> PartitionedTable:
    """Return the table of averages per ticker and day, with the totals needed to refresh them.

    It is partitioned by ticker bucket and year. A bucket's years have consecutive partition IDs.
    """
    schema = {
        "ticker": "string",
        "trade_date": "date",
        "close_sum": "decimal(38,4)",
        "close_count": "bigint",
        **{f"avg_{months}m": "double" for months in HORIZONS},
        "change": "string",
        "delivery": "string",
    }
    partition_expr = f"{ticker_bucket_sql(num_buckets)} * 100000 + year(trade_date)"
    return PartitionedTable(spark, path, schema, partition_expr)


def refresh_average_table(
    table: PartitionedTable, batch_df: DataFrame, batch_id: str
) -> None:
    """Refresh the stored averages with a batch of quotes. `batch_id` makes the write idempotent.

    A quote affects averages up to a year later, and each average looks back up to a year. The
    quote's partition and the next year's are rewritten, while the previous year's is only read.
    """
    batch_partitions = table.slices_of(batch_df)
    target_partitions = {
        partition + offset for partition in batch_partitions for offset in (0, 1)
    }
    existing_df = table.read(
        target_partitions | {partition - 1 for partition in batch_partitions}
    ).drop("delivery")
    refreshed_df = quote_averages.refresh_averages(existing_df, batch_df).filter(
        table.slice.isin(target_partitions)
    )
    table.write_once(refreshed_df.withColumn("delivery", F.lit(batch_id)), batch_id)


def read_averages(table: PartitionedTable) -> DataFrame:
    """Read the stored averages, with `change` showing how the latest batch affected each day."""
    is_latest_batch = F.col("delivery").isin(table.labels()[-1:])
    df = table.read().withColumn(
        "change", F.when(is_latest_batch, F.col("change")).otherwise("kept")
    )
    return df.drop("delivery", *quote_averages.TOTAL_COLUMNS)


def trailing_average_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = INITIAL_LOAD_CUTOFF
) -> DataFrame:
    """Build averages from loads before `cutoff`, then apply new and late-arriving quotes."""
    quotes_df = read_input(spark, data_dir, "daily_quotes")
    is_initial_load = F.col("loaded_at") < timestamp_ntz_literal(cutoff)
    table = average_table(spark, new_scratch_path(spark, "trailing-averages"))
    refresh_average_table(
        table, quotes_df.filter(is_initial_load), f"before-{cutoff:%Y%m%d}"
    )
    refresh_average_table(
        table, quotes_df.filter(~is_initial_load), f"since-{cutoff:%Y%m%d}"
    )
    return read_averages(table)


def quote_trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 1-, 3-, 6- and 12-month average close for each archived quote."""
    quotes_df = read_input(spark, data_dir, "daily_quotes")
    return quote_averages.trailing_averages(
        quotes_df.select("ticker", "trade_date", "close_price")
    )


def quote_period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing average closes for each valuation date, including non-trading days."""
    return quote_averages.compute_period_averages(
        read_input(spark, data_dir, "daily_quotes"),
        read_input(spark, data_dir, "valuation_dates"),
    )


def stock_report_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock report from archived quotes with both 365-day and full-year warm-ups."""
    start_dates_df = quote_averages.get_report_start_dates(
        read_input(spark, data_dir, "report_requests")
    )
    return quote_averages.build_warmup_comparison(
        read_input(spark, data_dir, "daily_quotes"), start_dates_df
    )


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker's 1-month average crosses its 12-month average."""
    return quote_signals.find_crossovers(read_input(spark, data_dir, "daily_quotes"))


def average_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each ticker only while it closes above its average, versus buy-and-hold."""
    return backtests.backtest_average_rule(read_input(spark, data_dir, "daily_quotes"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tickers closing above their own average, per day and horizon."""
    return quote_signals.compute_market_breadth(
        read_input(spark, data_dir, "daily_quotes")
    )


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers of each month."""
    return quote_signals.find_top_movers(read_input(spark, data_dir, "daily_quotes"))


def ticker_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, maximum drawdown and market beta per ticker."""
    return quote_signals.compute_risk_profile(
        read_input(spark, data_dir, "daily_quotes")
    )

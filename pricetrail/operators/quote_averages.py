"""Compute trailing averages of closing prices and build the stock report from them.

An average covers a ticker's non-null closes from N calendar months before a day up to, but
excluding, that day. Duplicate rows are all counted. Quotes are pre-aggregated by day, so
repeated reloads of a ticker do not skew the window computation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import parse_iso_date
from pricetrail.functions.numbers import round_average
from pricetrail.operators.keyed import join_per_key
from pricetrail.operators.trailing import add_trailing_sums
from pricetrail.settings import HORIZONS

DAILY_KEYS = ("ticker", "trade_date")
TOTAL_COLUMNS = ("close_sum", "close_count")
WARMUP_DAYS = 365


def compute_daily_totals(quotes: DataFrame) -> DataFrame:
    """Compute the exact `close_sum` and the `close_count` per ticker and day."""
    return quotes.groupBy(*DAILY_KEYS).agg(
        F.expr("CAST(sum(close_price) AS decimal(38,4)) AS close_sum"),
        F.expr("count(close_price) AS close_count"),
    )


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Return an exact sum divided by its count, to three decimals, or null if the count is 0."""
    return round_average(F.expr(f"try_divide(double({sum_col}), {count_col})"))


def _average_columns(horizons: Sequence[int]) -> list[Column]:
    return [
        rounded_mean(f"close_sum_{months}m", f"close_count_{months}m").alias(
            f"avg_{months}m"
        )
        for months in horizons
    ]


def compute_daily_averages(
    quotes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per ticker and day, with an `avg_Nm` column for each horizon."""
    trailing_sums = add_trailing_sums(
        compute_daily_totals(quotes), *DAILY_KEYS, TOTAL_COLUMNS, horizons
    )
    return trailing_sums.select(*DAILY_KEYS, *_average_columns(horizons))


def trailing_averages(
    quotes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Join each quote to the trailing averages for its ticker and day."""
    # The averages have about one row per quote: too many to broadcast, even if the files are small.
    return join_per_key(
        quotes,
        compute_daily_averages(quotes, horizons).hint("merge"),
        DAILY_KEYS,
        "left",
    )


def compute_period_averages(
    quotes: DataFrame, requests: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the unrounded average for each requested (ticker, as_of_date) and horizon.

    Requested dates need not be trading days. They are unioned into the time series with null
    closes to avoid a range join.
    """
    requested_dates = requests.dropna(subset=["ticker", "as_of_date"]).selectExpr(
        "ticker", "as_of_date", "NULL AS close_price", "true AS is_wanted"
    )
    daily_totals = (
        requested_dates.union(quotes.selectExpr(*DAILY_KEYS, "close_price", "false"))
        .groupBy("ticker", "as_of_date")
        .agg(
            F.expr("sum(close_price) AS close_sum"),
            F.expr("count(close_price) AS close_count"),
            F.expr("any(is_wanted) AS is_wanted"),
        )
    )
    stack_args = ", ".join(
        f"{months}, close_count_{months}m,"
        f" try_divide(double(close_sum_{months}m), close_count_{months}m)"
        for months in horizons
    )
    return (
        add_trailing_sums(daily_totals, "ticker", "as_of_date", TOTAL_COLUMNS, horizons)
        .filter("is_wanted")
        .selectExpr(
            "ticker",
            "as_of_date",
            f"stack({len(horizons)}, {stack_args}) AS (months, close_count, avg_close)",
        )
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the report requests whose `start_date` is not a valid year-month-day date."""
    return requests.filter(parse_iso_date("start_date").isNull())


def get_report_start_dates(requests: DataFrame) -> DataFrame:
    """Return each ticker's earliest valid `start_date`, omitting tickers without one."""
    earliest = F.min(parse_iso_date("start_date")).alias("start_date")
    return requests.groupBy("ticker").agg(earliest).filter("start_date IS NOT NULL")


def filter_with_warmup(
    quotes: DataFrame, start_dates: DataFrame, months: int | None = None
) -> DataFrame:
    """Join quotes to each requested ticker's `start_date` and keep those from the warm-up onward.

    The warm-up covers the 365 days before `start_date`, or `months` calendar months if given.
    """
    cutoff = (
        f"add_months(start_date, -{months})"
        if months
        else f"start_date - {WARMUP_DAYS}"
    )
    return join_per_key(quotes, start_dates, ["ticker"]).filter(
        f"trade_date >= {cutoff}"
    )


def filter_report_period(df: DataFrame) -> DataFrame:
    """Keep rows on or after their `start_date`. Reports have no end date."""
    return df.filter("trade_date >= start_date")


def build_report(
    quotes: DataFrame,
    start_dates: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    full_warmup: bool = False,
) -> DataFrame:
    """Return each requested ticker's quotes and trailing averages from its start date onward.

    The 365-day warm-up is a day short of a year if it spans a leap day; `full_warmup` avoids this.
    """
    quotes_with_warmup = filter_with_warmup(
        quotes, start_dates, max(horizons) if full_warmup else None
    )
    return filter_report_period(trailing_averages(quotes_with_warmup, horizons)).drop(
        "start_date"
    )


def build_warmup_comparison(quotes: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Report closes using the 365-day warm-up, adding `avg_12m_full` from the full-year warm-up."""
    closes = filter_with_warmup(
        quotes.select(*DAILY_KEYS, "close_price"), start_dates, months=12
    )
    warmup_filter = f"FILTER (WHERE trade_date >= start_date - {WARMUP_DAYS})"
    daily_totals = closes.groupBy(*DAILY_KEYS).agg(
        F.expr(f"sum(close_price) {warmup_filter} AS close_sum"),
        F.expr(f"count(close_price) {warmup_filter} AS close_count"),
        F.expr("sum(close_price) AS full_sum"),
        F.expr("count(close_price) AS full_count"),
    )
    averages = add_trailing_sums(
        daily_totals, *DAILY_KEYS, (*TOTAL_COLUMNS, "full_sum", "full_count"), HORIZONS
    ).select(
        *DAILY_KEYS,
        *_average_columns(HORIZONS),
        rounded_mean("full_sum_12m", "full_count_12m").alias("avg_12m_full"),
    )
    return join_per_key(filter_report_period(closes), averages, DAILY_KEYS).selectExpr(
        "ticker", "start_date", "* EXCEPT (ticker, start_date)"
    )


def refresh_averages(existing: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Incrementally update a table of daily totals and averages with new quotes.

    The existing totals are reused to avoid rescanning the archive, and tickers without new quotes
    pass through unchanged. `change` labels each day as 'inserted', 'revised' (a new close falls
    within its longest horizon) or 'kept'.
    """
    new_totals = compute_daily_totals(new_quotes)
    affected_tickers = new_quotes.select("ticker").distinct()
    daily_totals = (
        existing.join(affected_tickers, "ticker", "left_semi")
        .selectExpr(*DAILY_KEYS, *TOTAL_COLUMNS, "0L AS arrived", "true AS was_stored")
        .union(
            new_totals.selectExpr(*DAILY_KEYS, *TOTAL_COLUMNS, "close_count", "false")
        )
        .groupBy(*DAILY_KEYS)
        .agg(
            *(
                F.expr(f"sum({column}) AS {column}")
                for column in (*TOTAL_COLUMNS, "arrived")
            ),
            F.expr("any(was_stored) AS was_stored"),
        )
    )
    change_type_sql = f"""
        CASE WHEN NOT was_stored THEN 'inserted'
             WHEN arrived_{max(HORIZONS)}m > 0 THEN 'revised'
             ELSE 'kept' END AS change"""
    refreshed = add_trailing_sums(
        daily_totals, *DAILY_KEYS, (*TOTAL_COLUMNS, "arrived"), HORIZONS
    ).select(
        *DAILY_KEYS,
        *TOTAL_COLUMNS,
        *_average_columns(HORIZONS),
        F.expr(change_type_sql),
    )
    unchanged = existing.join(affected_tickers, "ticker", "left_anti").withColumn(
        "change", F.lit("kept")
    )
    return refreshed.unionByName(unchanged)

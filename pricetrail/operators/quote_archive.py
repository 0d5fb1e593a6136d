"""Deduplicate the append-only quote archive and check for restatements, gaps and quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.keyed import aggregate_per_key, max_row_per_key, join_per_key
from pricetrail.operators.quote_averages import DAILY_KEYS
from pricetrail.schemas import QUOTE_SCHEMA

# Columns that break ties between rows with the same load time, in priority order.
TIE_BREAKERS = (
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
    "turnover",
)


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest loaded close per ticker and day, breaking ties by the highest close."""
    closes = quotes.filter("close_price IS NOT NULL")
    return max_row_per_key(closes, DAILY_KEYS, ("loaded_at", "close_price")).drop(
        "loaded_at"
    )


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes to one full row per ticker and day. Requires `loaded_at` and `source`.

    Prefers rows with a non-null close, then the latest load, then rows whose source is 'page'.
    """
    candidates = quotes.selectExpr(
        "*", "close_price IS NOT NULL AS has_close", "source = 'page' AS from_page"
    )
    order_cols = ("has_close", "loaded_at", "from_page", *TIE_BREAKERS)
    deduplicated = max_row_per_key(candidates, DAILY_KEYS, order_cols, keep=["source"])
    return deduplicated.selectExpr(*QUOTE_SCHEMA, "loaded_at", "source")


def find_restatements(quotes: DataFrame) -> DataFrame:
    """Find each ticker's days with conflicting closes, with the first and last close loaded."""
    closes = (
        quotes.filter("close_price IS NOT NULL")
        .groupBy(*DAILY_KEYS, "close_price")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(loaded_at) AS first_load"),
            F.expr("max(loaded_at) AS last_load"),
        )
    )
    return aggregate_per_key(
        closes,
        DAILY_KEYS,
        "sum(copies) AS row_count",
        "count(*) AS close_count",
        "min(struct(first_load, close_price)).close_price AS first_close",
        "max(struct(last_load, close_price)).close_price AS last_close",
        "min(first_load) AS first_loaded_at",
        "max(last_load) AS last_loaded_at",
    ).filter("close_count > 1")


def find_calendar_gaps(quotes: DataFrame) -> DataFrame:
    """Find ranges of missing trading sessions per ticker. A session is a day with any quote."""
    sessions = (
        quotes.select("trade_date")
        .distinct()
        .selectExpr(
            "trade_date",
            "row_number() OVER (ORDER BY trade_date) AS session_no",
            "lag(trade_date) OVER (ORDER BY trade_date) AS previous_session",
            "lead(trade_date) OVER (ORDER BY trade_date) AS next_session",
        )
    )
    ticker_window = "OVER (PARTITION BY ticker ORDER BY trade_date)"
    # Safe to broadcast: there is at most one session per calendar day, regardless of archive size.
    return (
        quotes.select(*DAILY_KEYS)
        .distinct()
        .join(F.broadcast(sessions), "trade_date")
        .selectExpr(
            "ticker",
            f"lag(next_session) {ticker_window} AS gap_start",
            "previous_session AS gap_end",
            f"bigint(session_no - lag(session_no) {ticker_window} - 1) AS missed_sessions",
        )
        .filter("missed_sessions > 0")
    )


def audit_quote_quality(quotes: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count rows, distinct days and violations of each data quality check per ticker."""
    checks = {
        "null_close": "close_price IS NULL",
        "not_positive": "least(open_price, high_price, low_price, close_price) <= 0",
        "high_below_low": "high_price < low_price",
        "close_outside": "close_price > high_price OR close_price < low_price",
        "turnover_without_volume": "volume = 0 AND turnover > 0",
        "late": f"datediff(date(loaded_at), trade_date) > {late_after_days}",
    }
    return quotes.groupBy("ticker").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT trade_date) AS day_count"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ),
    )


def get_asof_closes(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest close on or before each requested (ticker, as_of_date), with its age.

    Distinct requested dates are unioned into each ticker's time series and forward-filled.
    """
    join_keys = ("ticker", "as_of_date")
    closes = get_daily_closes(quotes).selectExpr(
        "ticker", "trade_date AS as_of_date", "struct(trade_date, close_price) AS quote"
    )
    forward_filled = (
        requests.select(*join_keys)
        .dropna()
        .distinct()
        .unionByName(closes, allowMissingColumns=True)
        .selectExpr(
            "*", "max(quote) OVER (PARTITION BY ticker ORDER BY as_of_date) AS known"
        )
        .filter("quote IS NULL")
    )
    return join_per_key(requests, forward_filled, join_keys, "left").selectExpr(
        *join_keys,
        "known.trade_date AS quote_date",
        "known.close_price",
        "datediff(as_of_date, known.trade_date) AS age_days",
    )


def aggregate_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes per ticker and day, then aggregate them into monthly OHLCV bars."""
    quotes_with_close = quotes.filter("close_price IS NOT NULL")
    daily_bars = max_row_per_key(
        quotes_with_close, DAILY_KEYS, ("loaded_at", *TIE_BREAKERS)
    )
    return daily_bars.groupBy(
        "ticker", F.expr("trunc(trade_date, 'month') AS month")
    ).agg(
        F.expr("min_by(open_price, trade_date) AS open_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max_by(close_price, trade_date) AS close_price"),
        F.expr("try_sum(volume) AS volume"),
        F.expr("sum(turnover) AS turnover"),
        F.expr("count(*) AS day_count"),
    )


def reconcile(archive: DataFrame, fetched: DataFrame) -> DataFrame:
    """Compare fetched closes with the archive and count each ticker's days by outcome.

    An archived day is `confirmed` if every fetched close matches, and `contradicted` otherwise.
    """
    fetched_ranges = (
        fetched.filter("close_price IS NOT NULL")
        .groupBy(*DAILY_KEYS)
        .agg(F.expr("min(close_price) AS low"), F.expr("max(close_price) AS high"))
    )
    return (
        fetched_ranges.join(get_daily_closes(archive), list(DAILY_KEYS), "left")
        .selectExpr("*", "low = close_price AND high = close_price AS agrees")
        .groupBy("ticker")
        .agg(
            F.expr("count_if(agrees IS NULL) AS new_days"),
            F.expr("count_if(agrees) AS confirmed_days"),
            F.expr("count_if(NOT agrees) AS contradicted_days"),
            F.expr("min(trade_date) FILTER (WHERE NOT agrees) AS first_contradiction"),
        )
    )


def adjust_for_splits(quotes: DataFrame, tolerance: float = 0.08) -> DataFrame:
    """Return positive daily closes with an `adjusted_close` back-adjusted for stock splits.

    `split_ratio` is set when a close is within `tolerance` of 1/N or N times the previous close,
    for an integer N. That close must be at most a week older. The surrounding days must confirm
    the ratio, so that a mistyped close is not detected as two splits.
    """
    ticker_window = "OVER (PARTITION BY ticker ORDER BY trade_date)"
    desc_window = "OVER (PARTITION BY ticker ORDER BY trade_date DESC)"
    is_split = f"""
        whole <> 1 AND days_apart <= 7
        AND abs(fall / whole - 1) <= {tolerance}
        AND abs(wider_fall / whole - 1) <= {3 * tolerance}"""
    return (
        get_daily_closes(quotes)
        .filter("close_price > 0")
        .selectExpr(
            "*",
            f"datediff(trade_date, lag(trade_date) {ticker_window}) AS days_apart",
            f"double(lag(close_price) {ticker_window}) / close_price AS fall",
            f"double(lag(close_price, 2) {ticker_window}) / lead(close_price) {ticker_window} AS wider_fall",
        )
        .selectExpr("*", "if(fall >= 1, round(fall), 1 / round(1 / fall)) AS whole")
        .selectExpr(
            *DAILY_KEYS, "close_price", f"if({is_split}, whole, NULL) AS split_ratio"
        )
        .selectExpr(
            "*",
            f"close_price * nvl(split_ratio, 1) / exp(sum(ln(nvl(split_ratio, 1))) {desc_window})"
            " AS adjusted_close",
        )
    )

"""Derive ticker and market indicators from closing prices and their trailing averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.keyed import top_n_per_key
from pricetrail.operators.quote_archive import get_daily_closes
from pricetrail.operators.quote_averages import DAILY_KEYS, compute_daily_averages
from pricetrail.operators.trailing import add_trailing_sums
from pricetrail.settings import HORIZONS

_TICKER_WINDOW = "OVER (PARTITION BY ticker ORDER BY trade_date)"


def find_crossovers(
    quotes: DataFrame, fast_months: int = 1, slow_months: int = 12
) -> DataFrame:
    """Find the days on which the fast moving average crosses the slow one."""
    fast_col = f"avg_{fast_months}m"
    slow_col = f"avg_{slow_months}m"
    return (
        compute_daily_averages(quotes, (fast_months, slow_months))
        .filter(f"{fast_col} <> {slow_col}")
        .selectExpr("*", f"if({fast_col} > {slow_col}, 'up', 'down') AS direction")
        .selectExpr(
            "*",
            f"lag(direction) {_TICKER_WINDOW} AS previous_direction",
            f"lag(trade_date) {_TICKER_WINDOW} AS previous_date",
        )
        .filter("direction <> previous_direction")
        .selectExpr(*DAILY_KEYS, "direction", "previous_date", fast_col, slow_col)
    )


def compute_market_breadth(
    quotes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count the tickers that closed above and below their trailing average, per day and horizon.

    Compares close * count with the sum, so that rounding from division cannot hide a tie.
    """
    closes = get_daily_closes(quotes).selectExpr("*", "1 AS days")
    stack_args = ", ".join(
        f"{months}, days_{months}m, close_price * days_{months}m - close_price_{months}m"
        for months in horizons
    )
    return (
        add_trailing_sums(closes, *DAILY_KEYS, ("close_price", "days"), horizons)
        .selectExpr(
            "trade_date",
            f"stack({len(horizons)}, {stack_args}) AS (months, known_days, excess)",
        )
        .filter("known_days > 0")
        .groupBy("trade_date", "months")
        .agg(
            F.expr("count(*) AS ticker_count"),
            F.expr("count_if(excess > 0) AS above_count"),
            F.expr("count_if(excess < 0) AS below_count"),
        )
        .selectExpr("*", "above_count / ticker_count AS above_share")
    )


def find_top_movers(quotes: DataFrame, limit: int = 10) -> DataFrame:
    """Find each month's top gainers and losers relative to the previous calendar month."""
    month_window = "OVER (PARTITION BY ticker ORDER BY month)"
    monthly_returns = (
        get_daily_closes(quotes)
        .filter("close_price > 0")
        .groupBy("ticker", F.expr("trunc(trade_date, 'month') AS month"))
        .agg(F.expr("max_by(close_price, trade_date) AS close_price"))
        .selectExpr(
            "*",
            f"lag(close_price) {month_window} AS previous_close",
            f"lag(month) {month_window} AS previous_month",
        )
        .filter("previous_month = add_months(month, -1)")
        .selectExpr(
            "*",
            "CAST((close_price - previous_close) / previous_close AS decimal(26,6)) AS change",
            "if(change > 0, 'gain', 'loss') AS side",
        )
        .filter("change <> 0")
    )
    return top_n_per_key(
        monthly_returns, ("month", "side"), "abs(change) DESC, ticker", limit
    ).selectExpr(
        "month", "side", "place", "ticker", "close_price", "previous_close", "change"
    )


def compute_risk_profile(quotes: DataFrame) -> DataFrame:
    """Compute each ticker's log-return volatility, maximum drawdown and market beta."""
    daily_returns = (
        get_daily_closes(quotes)
        .filter("close_price > 0")
        .selectExpr(*DAILY_KEYS, "double(close_price) AS close")
        .selectExpr(
            *DAILY_KEYS,
            f"ln(close / lag(close) {_TICKER_WINDOW}) AS day_return",
            f"1 - close / max(close) {_TICKER_WINDOW} AS drawdown",
        )
    )
    market_returns = daily_returns.groupBy("trade_date").agg(
        F.expr("avg(day_return) AS market_return")
    )
    # Safe to broadcast: there is at most one market return per calendar day.
    return (
        daily_returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            F.expr("count(day_return) AS return_count"),
            F.expr("stddev_samp(day_return) AS volatility"),
            F.expr("max(drawdown) AS max_drawdown"),
            F.expr("regr_slope(day_return, market_return) AS beta"),
        )
    )

"""Backtests of a strategy that holds a ticker only while it is above its trailing average."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.quote_archive import get_daily_closes
from pricetrail.operators.quote_averages import DAILY_KEYS
from pricetrail.operators.trailing import add_trailing_sums
from pricetrail.settings import HORIZONS


def backtest_average_rule(
    quotes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return periods held, trade counts and growth versus buy-and-hold per ticker and horizon.

    When a close exceeds the exact mean of the preceding months, the position is held until the
    next close. Transaction costs are ignored and prices are not split-adjusted. Quotes are first
    reduced to daily closes, so window size is bounded by the number of calendar days. All
    windows share one shuffle.
    """
    closes = (
        get_daily_closes(quotes).filter("close_price > 0").selectExpr("*", "1 AS days")
    )
    signals = ", ".join(
        f"{n}, close_price * days_{n}m > close_price_{n}m" for n in horizons
    )
    window = "OVER (PARTITION BY ticker, months ORDER BY trade_date)"
    positions = (
        add_trailing_sums(closes, *DAILY_KEYS, ("close_price", "days"), horizons)
        .selectExpr(
            *DAILY_KEYS,
            "close_price",
            f"stack({len(horizons)}, {signals}) AS (months, signals)",
        )
        .selectExpr("*", f"lead(close_price) {window} AS next_close")
        .selectExpr("*", "signals AND next_close IS NOT NULL AS is_held")
        .selectExpr(
            "*",
            f"is_held AND NOT lag(is_held, 1, false) {window} AS buys",
            f"is_held AND NOT lead(is_held, 1, false) {window} AS sells",
        )
        .selectExpr(
            "*", f"last(if(buys, close_price, NULL), true) {window} AS bought_at"
        )
    )
    trade_growth = F.expr("if(sells, double(next_close) / double(bought_at), 1D)")
    first_close, last_close = (
        f"double({agg}(close_price, trade_date))" for agg in ("min_by", "max_by")
    )
    return positions.groupBy("ticker", "months").agg(
        F.expr("count_if(is_held) AS held_steps"),
        F.expr("count_if(sells) AS trade_count"),
        F.expr("count_if(sells AND next_close > bought_at) AS winning_trades"),
        F.product(trade_growth).alias("rule_growth"),
        F.expr(f"{last_close} / {first_close} AS hold_growth"),
    )

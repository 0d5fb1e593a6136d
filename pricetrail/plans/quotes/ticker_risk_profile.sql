WITH closes AS (
    SELECT ticker, trade_date, close_price
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close_price DESC) = 1
),
days AS (
    SELECT ticker, trade_date,
        ln(CAST(close_price AS DOUBLE) / lag(close_price) OVER series) AS day_return,
        1 - CAST(close_price AS DOUBLE) / max(close_price) OVER series AS drawdown
    FROM closes
    WHERE close_price > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
),
with_market AS (
    SELECT *, avg(day_return) OVER (PARTITION BY trade_date) AS market_return FROM days
)
SELECT ticker, count(day_return) AS return_count, stddev_samp(day_return) AS volatility,
    max(drawdown) AS max_drawdown,
    regr_sxy(day_return, market_return) / nullif(regr_sxx(day_return, market_return), 0) AS beta
FROM with_market
GROUP BY ticker

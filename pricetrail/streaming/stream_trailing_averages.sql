WITH placed AS (
    SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS latest,
        trade_date >= latest - INTERVAL 1 MONTH AND trade_date < latest AS within_1,
        trade_date >= latest - INTERVAL 3 MONTH AND trade_date < latest AS within_3,
        trade_date >= latest - INTERVAL 6 MONTH AND trade_date < latest AS within_6,
        trade_date >= latest - INTERVAL 12 MONTH AND trade_date < latest AS within_12
    FROM daily_quotes
)
SELECT ticker, latest AS trade_date,
    last(close_price ORDER BY loaded_at, close_price)
        FILTER (trade_date = latest AND close_price IS NOT NULL) AS close_price,
    round_even(CAST(sum(close_price) FILTER (within_1) AS DOUBLE)
        / count(close_price) FILTER (within_1) * 1000, 0) / 1000 AS avg_1m,
    round_even(CAST(sum(close_price) FILTER (within_3) AS DOUBLE)
        / count(close_price) FILTER (within_3) * 1000, 0) / 1000 AS avg_3m,
    round_even(CAST(sum(close_price) FILTER (within_6) AS DOUBLE)
        / count(close_price) FILTER (within_6) * 1000, 0) / 1000 AS avg_6m,
    round_even(CAST(sum(close_price) FILTER (within_12) AS DOUBLE)
        / count(close_price) FILTER (within_12) * 1000, 0) / 1000 AS avg_12m
FROM placed
GROUP BY ticker, latest

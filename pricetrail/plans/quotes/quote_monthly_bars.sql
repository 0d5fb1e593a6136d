WITH days AS (
    SELECT *
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY loaded_at DESC, close_price DESC, open_price DESC NULLS LAST,
            high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST,
            turnover DESC NULLS LAST) = 1
)
SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month,
    first(open_price ORDER BY trade_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY trade_date) AS close_price,
    CAST(sum(volume) AS BIGINT) AS volume,
    CAST(sum(turnover) AS DECIMAL(30, 2)) AS turnover,
    count(*) AS day_count
FROM days
GROUP BY ALL

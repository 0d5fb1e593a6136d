SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT close_price) AS close_count,
    first(close_price ORDER BY loaded_at, close_price) AS first_close,
    last(close_price ORDER BY loaded_at, close_price) AS last_close,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM daily_quotes
WHERE close_price IS NOT NULL
GROUP BY ticker, trade_date
HAVING close_count > 1

SELECT ticker, count(*) AS row_count, count(DISTINCT trade_date) AS day_count,
    count(*) - count(close_price) AS null_close,
    count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0)
        AS not_positive,
    count(*) FILTER (high_price < low_price) AS high_below_low,
    count(*) FILTER (close_price > high_price OR close_price < low_price) AS close_outside,
    count(*) FILTER (volume = 0 AND turnover > 0) AS turnover_without_volume,
    count(*) FILTER (CAST(loaded_at AS DATE) > trade_date + 7) AS late
FROM daily_quotes
GROUP BY ticker

WITH closes AS (
    SELECT ticker, trade_date, close_price
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close_price DESC) = 1
),
compared AS (
    SELECT today.trade_date, months,
        today.close_price * count(*) - sum(earlier.close_price) AS excess
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS months FROM closes) today
    JOIN closes earlier
        ON earlier.ticker = today.ticker
        AND earlier.trade_date >= CAST(today.trade_date - to_months(months) AS DATE)
        AND earlier.trade_date < today.trade_date
    GROUP BY today.ticker, today.trade_date, today.close_price, months
)
SELECT trade_date, months, count(*) AS ticker_count,
    count(*) FILTER (excess > 0) AS above_count,
    count(*) FILTER (excess < 0) AS below_count,
    above_count / ticker_count AS above_share
FROM compared
GROUP BY trade_date, months

WITH closes AS (
    SELECT ticker, trade_date, close_price
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close_price DESC) = 1
)
SELECT v.ticker, as_of_date, trade_date AS quote_date, close_price,
    CAST(as_of_date - trade_date AS INT) AS age_days
FROM valuation_dates v
ASOF LEFT JOIN closes c ON c.ticker = v.ticker AND v.as_of_date >= c.trade_date

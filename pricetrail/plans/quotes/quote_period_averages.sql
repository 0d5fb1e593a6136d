WITH wanted AS (
    SELECT DISTINCT ticker, as_of_date, unnest([1, 3, 6, 12]) AS months
    FROM valuation_dates
    WHERE ticker IS NOT NULL AND as_of_date IS NOT NULL
)
SELECT w.ticker, as_of_date, months, count(close_price) AS close_count,
    avg(close_price) AS avg_close
FROM wanted w
LEFT JOIN daily_quotes q
    ON q.ticker = w.ticker
    AND trade_date >= CAST(as_of_date - to_months(months) AS DATE)
    AND trade_date < as_of_date
GROUP BY ALL

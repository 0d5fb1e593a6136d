WITH closes AS (
    SELECT ticker, trade_date, close_price
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close_price DESC) = 1
),
month_closes AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month,
        arg_max(close_price, trade_date) AS close_price
    FROM closes
    WHERE close_price > 0
    GROUP BY ALL
),
moves AS (
    SELECT this.month, this.ticker, this.close_price, earlier.close_price AS previous_close,
        CAST(CAST(this.close_price AS DECIMAL(38, 4)) * 10000 AS HUGEINT) AS a,
        CAST(CAST(earlier.close_price AS DECIMAL(38, 4)) * 10000 AS HUGEINT) AS b,
        sign(a - b) * ((abs(a - b) * 2000000 + b) // (2 * b)) AS millionths
    FROM month_closes this
    JOIN month_closes earlier
        ON earlier.ticker = this.ticker AND earlier.month = this.month - INTERVAL 1 MONTH
)
SELECT month, if(millionths > 0, 'gain', 'loss') AS side,
    CAST(row_number() OVER (
        PARTITION BY month, millionths > 0 ORDER BY abs(millionths) DESC, ticker) AS INT) AS place,
    ticker, close_price, previous_close,
    CAST(CAST(millionths AS DECIMAL(26, 0)) * 0.000001 AS DECIMAL(26, 6)) AS change
FROM moves
WHERE millionths <> 0
QUALIFY place <= 10

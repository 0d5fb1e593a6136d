WITH days AS (
    SELECT ticker, trade_date, sum(close_price) AS close_sum, count(close_price) AS close_count
    FROM daily_quotes
    GROUP BY ALL
),
averages AS (
    SELECT ticker, trade_date,
        round_even(CAST(sum(close_sum) OVER m1 AS DOUBLE)
            / (sum(close_count) OVER m1) * 1000, 0) / 1000 AS avg_1m,
        round_even(CAST(sum(close_sum) OVER m12 AS DOUBLE)
            / (sum(close_count) OVER m12) * 1000, 0) / 1000 AS avg_12m
    FROM days
    WINDOW
        m1 AS (PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
        m12 AS (PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
sides AS (
    SELECT *, if(avg_1m > avg_12m, 'up', 'down') AS direction FROM averages WHERE avg_1m <> avg_12m
)
SELECT ticker, trade_date, direction, lag(trade_date) OVER series AS previous_date, avg_1m, avg_12m
FROM sides
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY direction <> lag(direction) OVER series

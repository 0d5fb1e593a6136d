WITH days AS (
    SELECT ticker, trade_date, sum(close_price) AS close_sum, count(close_price) AS close_count
    FROM daily_quotes
    GROUP BY ALL
),
averages AS (
    SELECT ticker, trade_date,
        round_even(CAST(sum(close_sum) OVER m1 AS DOUBLE)
            / (sum(close_count) OVER m1) * 1000, 0) / 1000 AS avg_1m,
        round_even(CAST(sum(close_sum) OVER m3 AS DOUBLE)
            / (sum(close_count) OVER m3) * 1000, 0) / 1000 AS avg_3m,
        round_even(CAST(sum(close_sum) OVER m6 AS DOUBLE)
            / (sum(close_count) OVER m6) * 1000, 0) / 1000 AS avg_6m,
        round_even(CAST(sum(close_sum) OVER m12 AS DOUBLE)
            / (sum(close_count) OVER m12) * 1000, 0) / 1000 AS avg_12m
    FROM days
    WINDOW
        m1 AS (PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
        m3 AS (PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
        m6 AS (PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
        m12 AS (PARTITION BY ticker ORDER BY trade_date
            RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT ticker, trade_date, close_price, avg_1m, avg_3m, avg_6m, avg_12m
FROM daily_quotes JOIN averages USING (ticker, trade_date)

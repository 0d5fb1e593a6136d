WITH starts AS (
    SELECT ticker, min(try_cast(start_date AS DATE)) AS start_date
    FROM report_requests
    WHERE regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date NOT LIKE '0000%'
    GROUP BY ALL
),
days AS (
    SELECT ticker, trade_date,
        sum(close_price) FILTER (trade_date >= start_date - 365) AS close_sum,
        count(close_price) FILTER (trade_date >= start_date - 365) AS close_count,
        sum(close_price) AS full_sum,
        count(close_price) AS full_count
    FROM daily_quotes JOIN starts USING (ticker)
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
            / (sum(close_count) OVER m12) * 1000, 0) / 1000 AS avg_12m,
        round_even(CAST(sum(full_sum) OVER m12 AS DOUBLE)
            / (sum(full_count) OVER m12) * 1000, 0) / 1000 AS avg_12m_full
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
SELECT ticker, start_date, trade_date, close_price, avg_1m, avg_3m, avg_6m, avg_12m, avg_12m_full
FROM daily_quotes JOIN starts USING (ticker) JOIN averages USING (ticker, trade_date)
WHERE trade_date >= start_date

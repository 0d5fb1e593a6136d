WITH sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS session_no
    FROM (SELECT DISTINCT trade_date FROM daily_quotes)
),
spans AS (
    SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM daily_quotes
    GROUP BY ticker
),
missed AS (
    SELECT ticker, trade_date,
        session_no - row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS gap
    FROM spans JOIN sessions ON trade_date BETWEEN first_day AND last_day
    ANTI JOIN daily_quotes USING (ticker, trade_date)
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missed_sessions
FROM missed
GROUP BY ticker, gap

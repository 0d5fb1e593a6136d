WITH daily AS (
    SELECT ticker, trade_date, close_price
    FROM daily_quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close_price DESC) = 1
),
closes AS (
    SELECT *, lead(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_close,
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS day_no
    FROM daily
    WHERE close_price > 0
),
days AS (SELECT *, unnest([1, 3, 6, 12]) AS months FROM closes),
held AS (
    SELECT today.ticker, months, today.day_no, today.close_price, today.next_close
    FROM days today
    JOIN closes earlier
        ON earlier.ticker = today.ticker
        AND earlier.trade_date >= CAST(today.trade_date - to_months(months) AS DATE)
        AND earlier.trade_date < today.trade_date
    WHERE today.next_close IS NOT NULL
    GROUP BY ALL
    HAVING today.close_price * count(*) > sum(earlier.close_price)
),
trades AS (
    SELECT ticker, months, count(*) AS steps,
        arg_max(next_close, day_no) > arg_min(close_price, day_no) AS wins,
        product(next_close::DOUBLE / close_price::DOUBLE) AS growth
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY ticker, months ORDER BY day_no) AS trade
        FROM held)
    GROUP BY ticker, months, trade
),
holding AS (
    SELECT ticker, months,
        arg_max(close_price, day_no)::DOUBLE / arg_min(close_price, day_no)::DOUBLE AS hold_growth
    FROM days
    GROUP BY ticker, months
)
SELECT ticker, months, coalesce(sum(steps), 0)::BIGINT AS held_steps, count(steps) AS trade_count,
    count(*) FILTER (wins) AS winning_trades, coalesce(product(growth), 1) AS rule_growth,
    hold_growth
FROM holding LEFT JOIN trades USING (ticker, months)
GROUP BY ticker, months, hold_growth

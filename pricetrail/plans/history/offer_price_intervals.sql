WITH prices AS (
    SELECT lower(rtrim(link_adress, ' ')) AS link_key, upload_date, min(price) AS price
    FROM offer_history
    WHERE price > 0 AND upload_date IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY link_key ORDER BY upload_date)
        - row_number() OVER (PARTITION BY link_key, price ORDER BY upload_date) AS island
    FROM prices
),
periods AS (
    SELECT link_key, price, min(upload_date) AS valid_from
    FROM islands
    GROUP BY link_key, price, island
)
SELECT link_key, CAST(row_number() OVER in_time AS INT) AS version, price, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    lag(price) OVER in_time AS previous_price,
    CAST(price - previous_price AS DOUBLE) / previous_price AS change_ratio
FROM periods
WINDOW in_time AS (PARTITION BY link_key ORDER BY valid_from)

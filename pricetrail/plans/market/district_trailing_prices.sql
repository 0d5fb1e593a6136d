WITH days AS (
    SELECT district, CAST(upload_date AS DATE) AS upload_day, count(*) AS row_count,
        sum(CAST(price AS DOUBLE) / CAST(surface AS DOUBLE)) AS total
    FROM offer_history
    WHERE district IS NOT NULL AND upload_date IS NOT NULL AND price > 0 AND surface > 0
    GROUP BY ALL
)
SELECT district, upload_day, row_count, total / row_count AS avg_day,
    sum(total) OVER m1 / sum(row_count) OVER m1 AS avg_1m,
    sum(total) OVER m3 / sum(row_count) OVER m3 AS avg_3m,
    sum(total) OVER m6 / sum(row_count) OVER m6 AS avg_6m,
    sum(total) OVER m12 / sum(row_count) OVER m12 AS avg_12m
FROM days
WINDOW
    m1 AS (PARTITION BY district ORDER BY upload_day
        RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
    m3 AS (PARTITION BY district ORDER BY upload_day
        RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
    m6 AS (PARTITION BY district ORDER BY upload_day
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING),
    m12 AS (PARTITION BY district ORDER BY upload_day
        RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING)

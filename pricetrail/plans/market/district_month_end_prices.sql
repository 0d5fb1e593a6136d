WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(upload_date)), max(upload_date), INTERVAL 1 MONTH))) AS month_end
    FROM offer_history
),
in_force AS (
    SELECT *
    FROM month_ends JOIN offer_history ON CAST(upload_date AS DATE) <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, lower(rtrim(link_adress, ' '))
        ORDER BY upload_date DESC, id DESC) = 1
),
medians AS (
    SELECT month_end, district, count(*) AS offer_count,
        median(CAST(price AS DOUBLE) / CAST(surface AS DOUBLE)) AS median_price_per_m2
    FROM in_force
    WHERE month_end - CAST(upload_date AS DATE) <= 90
        AND district IS NOT NULL AND price > 0 AND surface > 0
    GROUP BY ALL
)
SELECT this.*, earlier.median_price_per_m2 AS previous_median
FROM medians this
LEFT JOIN medians earlier
    ON earlier.district = this.district AND last_day(earlier.month_end + 1) = this.month_end

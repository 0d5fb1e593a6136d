SELECT CAST(date_trunc('week', upload_date) AS DATE) AS week_start,
    coalesce(district, '(none)') AS district,
    count(*) AS row_count,
    count(*) FILTER (coalesce(price, 0) = 0) AS unpriced_count,
    sum(price) FILTER (price > 0 AND surface > 0)
        / sum(surface) FILTER (price > 0 AND surface > 0) AS price_per_m2
FROM offer_history
WHERE upload_date IS NOT NULL
GROUP BY 1, 2

WITH current_rows AS (
    SELECT *, lower(rtrim(link_adress, ' ')) AS link_key
    FROM offer_history
    QUALIFY row_number() OVER (
        PARTITION BY link_key ORDER BY upload_date DESC NULLS LAST, id DESC) = 1
),
priced AS (
    SELECT coalesce(district, '(none)') AS d, coalesce(CAST(num_rooms AS VARCHAR), '(none)') AS r,
        coalesce(market, '(none)') AS m, price, surface
    FROM current_rows
    WHERE price > 0 AND surface > 0
)
SELECT coalesce(d, '(all)') AS district, coalesce(r, '(all)') AS rooms,
    coalesce(m, '(all)') AS market,
    count(*) AS offer_count, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS avg_price,
    median(CAST(price AS DOUBLE) / CAST(surface AS DOUBLE)) AS median_price_per_m2
FROM priced
GROUP BY ROLLUP (d, r, m)
HAVING count(*) > 0

WITH current_rows AS (
    SELECT *, lower(rtrim(link_adress, ' ')) AS link_key
    FROM offer_history
    QUALIFY row_number() OVER (
        PARTITION BY link_key ORDER BY upload_date DESC NULLS LAST, id DESC) = 1
)
SELECT id, link_adress, district, num_rooms, surface, price,
    CAST(price AS DOUBLE) / CAST(surface AS DOUBLE) AS price_per_m2
FROM current_rows
WHERE price > 0 AND price <= 500000 AND price <= 10000 * surface AND surface >= 40
    AND num_rooms IN (2, 3)
    AND district IN ('Chrędorice', 'Pónomice', 'Żyrzodany', 'Tręrzerowo', 'Czozdinów', 'Biwodice')

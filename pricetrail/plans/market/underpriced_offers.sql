WITH current_rows AS (
    SELECT *, lower(rtrim(link_adress, ' ')) AS link_key
    FROM offer_history
    QUALIFY row_number() OVER (
        PARTITION BY link_key ORDER BY upload_date DESC NULLS LAST, id DESC) = 1
),
priced AS (
    SELECT *, CAST(surface * 100 AS BIGINT) AS area,
        CAST(((CAST(price * 100 AS BIGINT) * 200 + area) // (2 * area)) * 0.01 AS DECIMAL(14, 2))
            AS price_per_m2
    FROM (SELECT * FROM current_rows UNION ALL BY NAME SELECT *, true AS staged FROM offer_staging)
    WHERE price > 0 AND surface > 0
),
peers AS (
    SELECT district, num_rooms, count(*) AS peer_count,
        list(price_per_m2 ORDER BY price_per_m2) AS prices,
        CAST((prices[(peer_count + 1) // 2] + prices[peer_count // 2 + 1]) * 0.5 AS DECIMAL(15, 3))
            AS peer_median
    FROM priced
    WHERE staged IS NULL
    GROUP BY district, num_rooms
)
SELECT id, link_adress, price_per_m2, peer_count, peer_median
FROM priced JOIN peers USING (district, num_rooms)
WHERE staged AND peer_count >= 10 AND price_per_m2 <= 0.8 * peer_median

WITH links AS (
    SELECT lower(rtrim(link_adress, ' ')) AS link_key,
        first(price ORDER BY upload_date, id) AS first_price,
        last(price ORDER BY upload_date, id) AS last_price,
        last(district ORDER BY upload_date, id) AS district
    FROM offer_history
    WHERE price > 0 AND upload_date IS NOT NULL
    GROUP BY link_key
    HAVING max(upload_date) > min(upload_date)
),
cuts AS (
    SELECT *, CAST(first_price * 100 AS BIGINT) AS a, CAST(last_price * 100 AS BIGINT) AS b,
        CAST((((a - b) * 2000000 + a) // (2 * a)) * 0.000001 AS DECIMAL(7, 6)) AS cut_share
    FROM links
    WHERE last_price < first_price AND district IS NOT NULL
)
SELECT district,
    CAST(row_number() OVER (PARTITION BY district ORDER BY cut_share DESC, link_key) AS INT)
        AS place,
    link_key, first_price, last_price, cut_share
FROM cuts
QUALIFY place <= 20

WITH stored_rows AS (SELECT *, lower(rtrim(link_adress, ' ')) AS link_key FROM offer_history),
staged AS (SELECT *, lower(rtrim(link_adress, ' ')) AS link_key FROM offer_staging),
latest AS (
    SELECT * FROM stored_rows QUALIFY upload_date = max(upload_date) OVER (PARTITION BY link_key)
)
SELECT staged.id,
    CASE WHEN staged.link_key NOT IN (SELECT link_key FROM stored_rows) THEN 'new'
        WHEN count(latest.id) = 0 THEN 'undated'
        WHEN bool_or(latest.price <> staged.price) THEN 'changed'
        WHEN staged.price IS NULL OR count(latest.price) = 0 THEN 'unpriced'
        ELSE 'unchanged' END AS status,
    staged.price,
    max(latest.upload_date) AS latest_upload,
    min(latest.price) AS stored_min,
    max(latest.price) AS stored_max
FROM staged LEFT JOIN latest ON latest.link_key = staged.link_key
GROUP BY staged.id, staged.link_key, staged.price

WITH current_rows AS (
    SELECT *, lower(rtrim(link_adress, ' ')) AS link_key
    FROM offer_history
    QUALIFY row_number() OVER (
        PARTITION BY link_key ORDER BY upload_date DESC NULLS LAST, id DESC) = 1
)
SELECT s.id AS staging_id,
    CAST(row_number() OVER (PARTITION BY s.id ORDER BY abs(c.surface - s.surface), c.id DESC)
        AS INT) AS place,
    c.id AS history_id, abs(c.surface - s.surface) AS surface_gap, c.price
FROM offer_staging s JOIN current_rows c USING (district, num_rooms)
WHERE c.link_key <> lower(rtrim(s.link_adress, ' ')) AND c.price > 0 AND surface_gap IS NOT NULL
QUALIFY place <= 5

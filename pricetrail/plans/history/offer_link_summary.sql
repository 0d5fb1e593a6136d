SELECT lower(rtrim(link_adress, ' ')) AS link_key,
    count(*) AS row_count,
    count(DISTINCT link_adress) AS spelling_count,
    count(DISTINCT upload_date) AS run_count,
    min(upload_date) AS first_upload,
    max(upload_date) AS latest_upload,
    count(DISTINCT price) FILTER (price > 0) AS price_count,
    min(price) FILTER (price > 0) AS min_price,
    max(price) FILTER (price > 0) AS max_price
FROM offer_history
GROUP BY link_key

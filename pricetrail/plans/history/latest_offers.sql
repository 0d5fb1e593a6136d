SELECT *
FROM offer_history
QUALIFY upload_date = max(upload_date) OVER (PARTITION BY lower(rtrim(link_adress, ' ')))

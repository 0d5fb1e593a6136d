SELECT *, coalesce(strftime(upload_date, '%Y-%m'), 'undated') AS upload_month
FROM (SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM offer_history GROUP BY ALL)

WITH runs AS (
    SELECT upload_date, row_number() OVER (ORDER BY upload_date) AS run_no
    FROM (SELECT DISTINCT upload_date FROM offer_batches)
),
seen AS (
    SELECT DISTINCT lower(rtrim(link_adress, ' ')) AS link_key, upload_date, run_no
    FROM offer_batches JOIN runs USING (upload_date)
    WHERE link_adress IS NOT NULL
),
starts AS (
    SELECT link_key, run_no AS first_run
    FROM seen
    WHERE NOT EXISTS (
        SELECT 1 FROM seen earlier
        WHERE earlier.link_key = seen.link_key AND seen.run_no - earlier.run_no IN (1, 2))
)
SELECT seen.link_key, min(upload_date) AS first_seen, max(upload_date) AS last_seen,
    count(*) AS run_count,
    CAST(CAST(last_seen AS DATE) - CAST(first_seen AS DATE) + 1 AS INT) AS days_listed,
    (SELECT count(*) FROM runs) - max(run_no) < 2 AS still_open
FROM seen ASOF JOIN starts ON starts.link_key = seen.link_key AND run_no >= first_run
GROUP BY seen.link_key, first_run

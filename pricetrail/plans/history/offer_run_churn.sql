WITH runs AS (
    SELECT upload_date, row_number() OVER (ORDER BY upload_date) AS run_no
    FROM (SELECT DISTINCT upload_date FROM offer_batches)
),
seen AS (
    SELECT DISTINCT lower(rtrim(link_adress, ' ')) AS link_key, upload_date, run_no
    FROM offer_batches JOIN runs USING (upload_date)
    WHERE link_adress IS NOT NULL
),
links AS (SELECT list(run_no) AS seen_in FROM seen GROUP BY link_key)
SELECT upload_date,
    count(*) FILTER (list_contains(seen_in, run_no)) AS link_count,
    count(*) FILTER (list_min(seen_in) = run_no) AS appeared,
    count(*) FILTER (list_has_all(seen_in, [run_no - 1, run_no])) AS stayed,
    count(*) FILTER (list_contains(seen_in, run_no) AND NOT list_contains(seen_in, run_no - 1)
        AND list_min(seen_in) < run_no) AS returned,
    count(*) FILTER (list_contains(seen_in, run_no - 1) AND NOT list_contains(seen_in, run_no))
        AS vanished
FROM runs LEFT JOIN links ON list_min(seen_in) <= run_no
GROUP BY upload_date

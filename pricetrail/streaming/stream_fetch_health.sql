WITH fetched AS (
    SELECT 'quote' AS feed, '<table class="qTableFull">' AS marker, * FROM quote_pages
    UNION ALL SELECT 'listing', '<div class="listing-title">', * FROM listing_pages
    UNION ALL SELECT 'offer', 'css-jcl595', * FROM offer_pages
),
in_periods AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(unnest([0, 10, 20]))
        AS period_start
    FROM fetched
)
SELECT feed, period_start, count(*) AS page_count,
    count(*) - count(html) AS failed_count,
    count(html) FILTER (http_status >= 400) AS error_count,
    count(*) FILTER (coalesce(http_status, 0) < 400 AND NOT contains(html, marker))
        AS unmarked_count,
    5 * (failed_count + error_count + unmarked_count) > page_count AS alert
FROM in_periods
GROUP BY feed, period_start

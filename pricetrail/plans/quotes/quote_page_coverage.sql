WITH planned AS (
    SELECT ticker, page_no,
        'https://kursy.example/historia/' || ticker || if(page_no = 1, '', ',' || page_no) AS url
    FROM (SELECT DISTINCT ticker, CAST(unnest(range(1, 15)) AS INT) AS page_no FROM report_requests)
)
SELECT ticker, page_no, planned.url,
    CASE WHEN kept.url IS NULL THEN 'missing'
        WHEN html IS NULL THEN 'failed'
        WHEN NOT contains(html, '<table class="qTableFull">') THEN 'no_table'
        ELSE 'ok' END AS state,
    http_status
FROM planned LEFT JOIN quote_pages kept ON kept.url = planned.url

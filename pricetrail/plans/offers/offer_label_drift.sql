WITH shown AS (
    SELECT fetch_id, run_ts, attr.attr_label, count(*) AS times
    FROM (SELECT fetch_id, run_ts, unnest(attrs) AS attr FROM offer_extracts)
    WHERE attr.attr_label IS NOT NULL
    GROUP BY ALL
)
SELECT attr_label,
    CASE WHEN attr_label IN ('Powierzchnia', 'Liczba pokoi', 'Rynek', 'Rodzaj zabudowy',
            'Rok budowy', 'Piętro', 'Liczba pięter', 'Materiał budynku', 'Ogrzewanie', 'Czynsz',
            'Okna', 'Stan wykończenia', 'Forma własności', 'Dostępne od') THEN 'mapped'
        WHEN attr_label IN ('link', 'Dzielnica', 'Osiedle', 'Ulica', 'Tytuł Oferty', 'Cena')
            THEN 'overridden'
        WHEN attr_label = 'Obsługa zdalna' THEN 'dropped'
        ELSE 'unknown' END AS status,
    count(*) AS extract_count,
    count(*) FILTER (times > 1) AS repeat_count,
    count(*) / (SELECT count(*) FROM offer_extracts) AS share,
    min(run_ts) AS first_seen,
    max(run_ts) AS last_seen
FROM shown
GROUP BY attr_label

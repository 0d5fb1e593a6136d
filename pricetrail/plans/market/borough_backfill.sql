WITH ballots AS (
    SELECT district, lower(street) AS street_key, borough,
        count(DISTINCT lower(rtrim(link_adress, ' '))) AS votes
    FROM offer_history SEMI JOIN known_boroughs USING (district, borough)
    WHERE street <> ''
    GROUP BY ALL
),
winners AS (
    SELECT *, CAST(sum(votes) OVER (PARTITION BY district, street_key) AS BIGINT) AS total_votes
    FROM ballots
    QUALIFY row_number() OVER (PARTITION BY district, street_key ORDER BY votes DESC, borough) = 1
)
SELECT id, w.borough, coalesce(votes, 0) AS votes, coalesce(total_votes, 0) AS total_votes
FROM offer_history h LEFT JOIN winners w ON w.district = h.district AND street_key = lower(street)
WHERE coalesce(h.borough, '') = ''

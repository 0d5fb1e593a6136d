WITH records AS (
    SELECT 'history' AS source, * FROM offer_history
    UNION ALL BY NAME SELECT 'staging' AS source, * FROM offer_staging
    UNION ALL BY NAME SELECT 'batch' AS source, * FROM offer_batches
)
SELECT * REPLACE (
    try_cast(CAST(surface AS VARCHAR) AS DECIMAL(18, 2)) AS surface,
    try_cast(CAST(rent AS VARCHAR) AS DECIMAL(18, 2)) AS rent,
    try_cast(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS price)
FROM records

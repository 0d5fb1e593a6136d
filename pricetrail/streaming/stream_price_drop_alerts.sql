WITH priced AS (
    SELECT lower(rtrim(link_adress, ' ')) AS link_key, upload_date,
        try_cast(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS rounded
    FROM offer_batches
),
lowest AS (
    SELECT link_key, upload_date, CAST(min(rounded) AS DECIMAL(10, 2)) AS price
    FROM priced
    WHERE link_key IS NOT NULL AND rounded > 0 AND rounded < 100000000
    GROUP BY ALL
)
SELECT this.*, earlier.price AS previous_price, earlier.upload_date AS previous_upload
FROM lowest this
ASOF JOIN lowest earlier
    ON earlier.link_key = this.link_key AND this.upload_date > earlier.upload_date
WHERE this.price <= 0.97 * earlier.price

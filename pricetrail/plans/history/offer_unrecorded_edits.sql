WITH current_rows AS (
    SELECT *, lower(rtrim(link_adress, ' ')) AS link_key
    FROM offer_history
    QUALIFY row_number() OVER (
        PARTITION BY link_key ORDER BY upload_date DESC NULLS LAST, id DESC) = 1
),
compared AS (
    SELECT s.id AS staging_id,
        unnest(['surface', 'num_rooms', 'rent', 'finishing_state', 'available_from', 'street',
            'offer_title']) AS field,
        c.id AS history_id,
        unnest([c.surface::VARCHAR, c.num_rooms::VARCHAR, c.rent::VARCHAR,
            c.finishing_state::VARCHAR, c.available_from::VARCHAR,
            c.street::VARCHAR, c.offer_title::VARCHAR]) AS old_value,
        unnest([s.surface::VARCHAR, s.num_rooms::VARCHAR, s.rent::VARCHAR,
            s.finishing_state::VARCHAR, s.available_from::VARCHAR,
            s.street::VARCHAR, s.offer_title::VARCHAR]) AS new_value
    FROM offer_staging s
    JOIN current_rows c ON c.link_key = lower(rtrim(s.link_adress, ' ')) AND c.price = s.price
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value

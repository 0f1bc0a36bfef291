SELECT media_id, hashed_id, name AS media_title, duration, status, type AS media_type,
       min(load_date) OVER (PARTITION BY media_id) AS first_load_date, load_date AS last_load_date,
       sha256(concat_ws('||', media_id, hashed_id)) AS media_surrogate_key
FROM media_metadata
WHERE metadata_error IS NULL
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC, ingested_at_utc DESC) = 1

SELECT media_id, load_date, hashed_id, id AS source_id, name AS media_title, duration, created AS created_at,
       updated AS updated_at, status, type AS media_type,
       sha256(concat_ws('||', media_id, hashed_id)) AS media_surrogate_key
FROM metadata_snapshots

-- Each media's newest description.
SELECT *
FROM media_metadata
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC, ingested_at_utc DESC) = 1

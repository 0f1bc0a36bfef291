-- Each media's description from the last run of each load date.
SELECT *
FROM media_metadata
QUALIFY row_number() OVER (PARTITION BY media_id, load_date ORDER BY ingested_at_utc DESC) = 1

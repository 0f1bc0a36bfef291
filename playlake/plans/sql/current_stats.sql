-- Each media's newest statistics.
SELECT *
FROM media_stats
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC, ingested_at_utc DESC) = 1

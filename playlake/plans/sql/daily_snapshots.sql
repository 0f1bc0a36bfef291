-- Each media's list of days from the last run of each load date.
SELECT *
FROM media_daily_stats
QUALIFY row_number() OVER (PARTITION BY media_id, load_date ORDER BY ingested_at_utc DESC) = 1

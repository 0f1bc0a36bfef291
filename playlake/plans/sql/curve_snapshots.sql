-- Each media's curve from the last run of each load date.
SELECT *
FROM media_engagement_curve
QUALIFY row_number() OVER (PARTITION BY media_id, load_date ORDER BY ingested_at_utc DESC) = 1

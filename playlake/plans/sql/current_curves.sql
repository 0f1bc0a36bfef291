-- Each media's newest curve.
SELECT *
FROM media_engagement_curve
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY load_date DESC, ingested_at_utc DESC) = 1

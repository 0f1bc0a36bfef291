SELECT * EXCLUDE (ingested_at_utc), CAST(load_date AS DATE) AS engagement_date,
       sha256(media_id || '||' || load_date) AS surrogate_key
FROM stats_snapshots

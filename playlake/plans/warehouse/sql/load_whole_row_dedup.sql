SELECT media_id, load_date, ingested_at_utc, hashed_id, name, stats.plays, stats.visitors,
       CAST(load_date AS DATE) AS engagement_date, sha256(concat_ws('||', hashed_id, name, load_date)) AS surrogate_key
FROM (SELECT DISTINCT * FROM media_aggregated_stats)

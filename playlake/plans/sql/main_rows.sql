-- The statistics snapshots with the same day's description.
SELECT media_id, name AS media_title, duration, status, type AS media_type,
       play_count, play_rate, engagement, hours_watched, visitors,
       load_date, CAST(load_date AS DATE) AS engagement_date, sha256(media_id || '||' || load_date) AS surrogate_key,
       strptime(facts.ingested_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS load_timestamp
FROM stats_snapshots AS facts
LEFT JOIN metadata_snapshots USING (media_id, load_date)

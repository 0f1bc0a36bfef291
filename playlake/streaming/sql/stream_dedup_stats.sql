-- When everything arrives in one batch, the newest document of each key is the one passed on.
SELECT media_id, load_date, sha256(media_id || '||' || load_date) AS surrogate_key, ingested_at_utc, play_count,
       visitors, hours_watched
FROM stats_snapshots

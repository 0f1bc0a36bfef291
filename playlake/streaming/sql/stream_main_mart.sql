SELECT media_id, load_date, facts.ingested_at_utc, play_count, visitors, hours_watched, name AS media_title, duration,
       type AS media_type
FROM stats_snapshots AS facts
LEFT JOIN metadata_snapshots USING (media_id, load_date)

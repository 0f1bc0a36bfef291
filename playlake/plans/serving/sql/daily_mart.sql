SELECT media_id, name AS media_title, load_date, stat_date, load_count, play_count, hours_watched
FROM daily_facts
LEFT JOIN metadata_snapshots USING (media_id, load_date)

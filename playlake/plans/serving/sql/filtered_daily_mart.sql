SELECT media_id, name AS media_title, load_date, stat_date, load_count, play_count, hours_watched
FROM daily_facts
JOIN metadata_snapshots USING (media_id, load_date)
WHERE name IN (SELECT name FROM metadata_snapshots WHERE type = 'Video')
  AND load_date IN (SELECT DISTINCT load_date FROM media_stats ORDER BY load_date DESC LIMIT 7)

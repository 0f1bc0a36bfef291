SELECT row_number() OVER (ORDER BY stat_date DESC NULLS LAST, media_id, load_date DESC) - 1 AS row_index,
       media_id, name AS media_title, load_date, stat_date, load_count, play_count, hours_watched
FROM daily_facts
JOIN metadata_snapshots USING (media_id, load_date)
WHERE name IS NOT NULL

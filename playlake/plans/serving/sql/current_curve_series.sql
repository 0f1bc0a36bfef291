SELECT media_id, second_index, name AS media_title, load_date, engagement_value, rewatch_value
FROM curve_seconds
JOIN metadata_snapshots USING (media_id, load_date)
SEMI JOIN current_curves USING (media_id, load_date)
WHERE name IS NOT NULL

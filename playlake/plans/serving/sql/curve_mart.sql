SELECT media_id, name AS media_title, load_date, second_index, engagement, engagement_value, rewatch_value
FROM curve_seconds
LEFT JOIN metadata_snapshots USING (media_id, load_date)

SELECT media_id, load_date, CAST(coalesce(len(engagement_data), 0) AS INTEGER) AS engagement_length,
       CAST(coalesce(len(rewatch_data), 0) AS INTEGER) AS rewatch_length,
       CAST(engagement_length + rewatch_length - coalesce(list_count(engagement_data), 0)
            - coalesce(list_count(rewatch_data), 0) AS INTEGER) AS null_points,
       greatest(rewatch_length - engagement_length, 0) AS dropped_rewatch_points, duration,
       coalesce(abs(duration - engagement_length) > 1, false) AS off_duration
FROM curve_snapshots
LEFT JOIN metadata_snapshots USING (media_id, load_date)
WHERE engagement_length = 0 OR engagement_length <> rewatch_length OR null_points > 0 OR off_duration

SELECT media_id, load_date, play_count, visitors, hours_watched, run_count
FROM stats_snapshots
JOIN (SELECT media_id, count(DISTINCT run_id) AS run_count FROM run_requests GROUP BY media_id) USING (media_id)

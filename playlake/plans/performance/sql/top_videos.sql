SELECT CAST(row_number() OVER (ORDER BY play_count DESC, media_id) AS INTEGER) AS play_rank, media_id,
       name AS media_title, play_count, visitors, hours_watched, engagement
FROM current_stats
LEFT JOIN current_metadata USING (media_id)
WHERE play_count IS NOT NULL
QUALIFY play_rank <= 10

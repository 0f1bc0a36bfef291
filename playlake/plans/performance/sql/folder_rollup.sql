SELECT CASE grouping(account_id, folder_hashed_id) WHEN 0 THEN 'folder' WHEN 1 THEN 'account' ELSE 'all' END AS level,
       account_id, folder_hashed_id, count(*) AS media_count, count(*) FILTER (archived) AS archived_count,
       count(s.ingested_at_utc) AS tracked_count, coalesce(sum(duration / 3600), 0) AS library_hours,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count, coalesce(sum(hours_watched), 0) AS hours_watched
FROM current_library
LEFT JOIN current_stats AS s USING (media_id)
GROUP BY ROLLUP (account_id, folder_hashed_id)

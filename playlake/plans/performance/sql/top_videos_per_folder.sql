SELECT media_id, account_id, folder_hashed_id, folder_name, media_title, play_count,
       CAST(dense_rank() OVER (
           PARTITION BY account_id, folder_hashed_id ORDER BY play_count DESC
       ) AS INTEGER) AS play_rank
FROM current_library
JOIN current_stats USING (media_id)
WHERE play_count > 0 AND folder_hashed_id IS NOT NULL
QUALIFY play_rank <= 3

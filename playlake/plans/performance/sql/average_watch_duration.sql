SELECT *, CASE WHEN play_count > 0 THEN hours_watched * 3600 / play_count END AS avg_watch_seconds
FROM (
    SELECT load_date, media_type, count(*) AS media_count, CAST(sum(play_count) AS BIGINT) AS play_count,
           sum(hours_watched) AS hours_watched
    FROM main_rows
    WHERE play_count IS NOT NULL AND hours_watched IS NOT NULL
    GROUP BY load_date, media_type
)

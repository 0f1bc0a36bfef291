WITH passing AS (
    SELECT media_id, load_date, name AS media_title
    FROM metadata_snapshots
    WHERE name IN (SELECT name FROM metadata_snapshots WHERE type = 'Video')
      AND load_date IN (SELECT DISTINCT load_date FROM media_stats ORDER BY load_date DESC LIMIT 7)
), totals AS (
    SELECT ['trend', 'bars', 'kpis'][grouping(load_date, media_title)] AS panel, load_date, media_title,
           CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CASE WHEN panel <> 'bars' THEN coalesce(sum(hours_watched), 0) END AS hours_watched,
           CASE WHEN panel <> 'bars' THEN avg(play_rate) END AS play_rate,
           CASE WHEN panel <> 'bars' THEN avg(engagement) END AS engagement
    FROM stats_snapshots
    JOIN passing USING (media_id, load_date)
    GROUP BY GROUPING SETS ((load_date), (media_title), ())
)
SELECT panel, load_date, media_title, media_id, second_index, play_count, visitors, hours_watched, play_rate,
       engagement, engagement_value, rewatch_value
FROM (
    SELECT * FROM totals
    UNION ALL BY NAME
    SELECT 'curve' AS panel, * EXCLUDE (engagement) FROM curve_seconds JOIN passing USING (media_id, load_date)
)

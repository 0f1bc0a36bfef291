WITH media AS (
    SELECT *, CASE WHEN play_rate IS NOT NULL AND visitors > 0 THEN visitors END AS weight
    FROM current_stats
    LEFT JOIN current_metadata USING (media_id)
)
SELECT media_id, name AS media_title, type AS media_type, play_count, visitors, hours_watched, play_rate,
       play_count / nullif(sum(play_count) OVER (), 0) AS play_share,
       sum(play_rate * weight) OVER (PARTITION BY type) / sum(weight) OVER (PARTITION BY type) AS type_play_rate,
       CASE WHEN engagement IS NOT NULL
            THEN cume_dist() OVER (PARTITION BY engagement IS NULL ORDER BY engagement) END AS engagement_percentile
FROM media

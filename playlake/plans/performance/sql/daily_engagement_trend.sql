SELECT *, CASE WHEN load_count > 0 THEN play_count / load_count END AS plays_per_load,
       CAST(sum(play_count) OVER (ORDER BY stat_date RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS plays_7d,
       max(play_count) OVER (
           ORDER BY stat_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
       ) AS plays_week_before
FROM (
    SELECT stat_date, count(*) AS media_count, CAST(coalesce(sum(load_count), 0) AS BIGINT) AS load_count,
           CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count, coalesce(sum(hours_watched), 0) AS hours_watched
    FROM current_days
    GROUP BY stat_date
)

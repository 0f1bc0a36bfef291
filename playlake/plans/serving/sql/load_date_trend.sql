SELECT engagement_date AS load_date, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count,
       CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors, coalesce(sum(hours_watched), 0) AS hours_watched,
       avg(play_rate) AS play_rate, avg(engagement) AS engagement
FROM main_rows
WHERE media_title IS NOT NULL
GROUP BY engagement_date

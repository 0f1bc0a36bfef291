SELECT today.media_id, today.stat_date, today.play_count, CAST(count(past.play_count) AS INTEGER) AS history_days,
       median(CAST(past.play_count AS DOUBLE)) AS usual_plays
FROM current_days AS today
JOIN current_days AS past ON past.media_id = today.media_id AND today.stat_date - past.stat_date BETWEEN 1 AND 14
WHERE today.play_count >= 20
GROUP BY today.media_id, today.stat_date, today.play_count
HAVING history_days >= 7 AND today.play_count > 3 * usual_plays

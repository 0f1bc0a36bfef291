SELECT *, format('{:,}', total_plays) AS plays_label, format('{:,}', total_visitors) AS visitors_label,
       format('{:.2f}%', avg_play_rate * 100) AS play_rate_label,
       format('{:.2f}%', avg_engagement * 100) AS engagement_label, format('{:,.2f}', total_hours) AS hours_label
FROM (
    SELECT CAST(coalesce(sum(play_count), 0) AS BIGINT) AS total_plays,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS total_visitors,
           avg(play_rate) AS avg_play_rate, avg(engagement) AS avg_engagement,
           coalesce(sum(hours_watched), 0) AS total_hours
    FROM main_rows
    WHERE media_title IS NOT NULL
)

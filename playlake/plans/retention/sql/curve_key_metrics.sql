SELECT media_id, load_date, engagement, CAST(count(*) AS INTEGER) AS curve_points,
       avg(engagement_value) AS avg_engagement_value, max(engagement_value) AS peak_engagement_value,
       coalesce(sum(rewatch_value), 0) AS rewatch_total,
       CASE WHEN sum(engagement_value) > 0 THEN rewatch_total / sum(engagement_value) END AS rewatch_share
FROM curve_seconds
GROUP BY media_id, load_date, engagement

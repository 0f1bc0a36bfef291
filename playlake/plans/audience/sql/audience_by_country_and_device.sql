SELECT upper(country) AS country, device.platform, device.mobile, count(*) AS play_count,
       count(DISTINCT visitor_id) AS visitor_count, avg(share) AS avg_share,
       avg(CAST(share = 1 AS INTEGER)) AS completion_rate
FROM rated_plays
GROUP BY ALL

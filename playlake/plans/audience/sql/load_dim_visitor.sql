SELECT visitor_id, min(played_at) AS first_seen_at, max(played_at) AS last_seen_at, count(*) AS play_count,
       count(DISTINCT media_id) AS media_count, first(media_id ORDER BY played_at, event_id) AS first_media_id,
       upper(last(country ORDER BY played_at, event_id) FILTER (country IS NOT NULL)) AS country,
       last(device.platform ORDER BY played_at, event_id) FILTER (device.platform IS NOT NULL) AS platform
FROM visitor_plays
GROUP BY visitor_id

SELECT media_id, CAST(make_timestamp(epoch_us(occurred_at)) AS DATE) AS view_date, count(*) AS play_count,
       count(*) FILTER (percent_viewed = 1) AS completed_plays,
       avg(percent_viewed) FILTER (percent_viewed BETWEEN 0 AND 1) AS avg_share
FROM (SELECT DISTINCT ON (event_id) * FROM visitor_events)
WHERE epoch_us(received_at) - epoch_us(occurred_at) <= 48 * 3600e6
GROUP BY media_id, view_date

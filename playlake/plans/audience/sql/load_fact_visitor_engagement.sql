WITH durations AS (
    SELECT media_id, last(duration ORDER BY load_date, ingested_at_utc) AS duration
    FROM media_metadata
    WHERE duration IS NOT NULL
    GROUP BY media_id
), plays AS (
    SELECT visitor_id, media_id, CAST(played_at AS DATE) AS view_date, duration,
           CASE WHEN percent_viewed BETWEEN 0 AND 1 THEN percent_viewed END AS watched
    FROM visitor_plays
    LEFT JOIN durations USING (media_id)
)
SELECT visitor_id, media_id, view_date, count(*) AS play_count, max(watched) AS max_share,
       sum(watched) * duration AS watched_seconds,
       sha256(concat_ws('||', visitor_id, media_id, view_date)) AS surrogate_key
FROM plays
GROUP BY visitor_id, media_id, view_date, duration

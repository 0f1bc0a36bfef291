WITH marked AS (
    SELECT *, coalesce(played_at > lag(played_at) OVER plays + INTERVAL 30 MINUTES, true) AS begins
    FROM visitor_plays
    WINDOW plays AS (PARTITION BY visitor_id ORDER BY played_at, event_id)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (begins) OVER (
        PARTITION BY visitor_id ORDER BY played_at, event_id
    ) AS INTEGER) AS session_number
    FROM marked
)
SELECT visitor_id, session_number, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS play_count,
       count(DISTINCT media_id) AS media_count, first(media_id ORDER BY played_at, event_id) AS entry_media_id,
       last(media_id ORDER BY played_at, event_id) AS exit_media_id
FROM numbered
GROUP BY visitor_id, session_number

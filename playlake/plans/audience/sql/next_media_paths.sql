WITH moves AS (
    SELECT visitor_id, media_id, lead(media_id) OVER plays AS next_media_id
    FROM visitor_plays
    WINDOW plays AS (PARTITION BY visitor_id ORDER BY played_at, event_id)
    QUALIFY next_media_id <> media_id AND lead(played_at) OVER plays <= played_at + INTERVAL 30 MINUTES
)
SELECT media_id,
       CAST(row_number() OVER (PARTITION BY media_id ORDER BY count(*) DESC, next_media_id) AS INTEGER) AS next_rank,
       next_media_id, count(*) AS move_count, count(DISTINCT visitor_id) AS visitor_count,
       count(*) / sum(count(*)) OVER (PARTITION BY media_id) AS move_share
FROM moves
GROUP BY media_id, next_media_id
QUALIFY next_rank <= 3

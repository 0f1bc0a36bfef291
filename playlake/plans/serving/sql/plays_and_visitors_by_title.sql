SELECT *, row_number() OVER (ORDER BY play_count DESC, media_title) AS play_rank,
       row_number() OVER (ORDER BY visitors DESC, media_title) AS visitor_rank
FROM (
    SELECT media_title, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors, count(DISTINCT media_id) AS media_count
    FROM main_rows
    WHERE media_title IS NOT NULL
    GROUP BY media_title
)

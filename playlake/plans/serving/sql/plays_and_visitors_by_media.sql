SELECT *, row_number() OVER (ORDER BY play_count DESC, media_id) AS play_rank,
       row_number() OVER (ORDER BY visitors DESC, media_id) AS visitor_rank
FROM (
    SELECT media_id, arg_max(media_title, load_date) AS media_title,
           CAST(coalesce(sum(play_count), 0) AS BIGINT) AS play_count,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors
    FROM main_rows
    WHERE media_title IS NOT NULL
    GROUP BY media_id
)

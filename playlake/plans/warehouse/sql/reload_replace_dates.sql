WITH numbered AS (
    SELECT *, CASE WHEN dense_rank() OVER (ORDER BY load_date DESC) <= 3 THEN 2 ELSE 1 END AS load_number
    FROM (SELECT DISTINCT * FROM media_stats)
)
SELECT media_id, load_date, ingested_at_utc, play_count, visitors, hours_watched, load_number,
       sha256(media_id || '||' || load_date) AS surrogate_key
FROM numbered
WINDOW runs AS (PARTITION BY media_id, load_date)
QUALIFY ingested_at_utc = CASE load_number WHEN 2 THEN max(ingested_at_utc) OVER runs
                                           ELSE min(ingested_at_utc) OVER runs END

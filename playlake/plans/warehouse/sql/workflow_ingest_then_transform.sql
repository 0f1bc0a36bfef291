WITH winners AS (
    SELECT * FROM run_requests
    WHERE succeeded
    QUALIFY row_number() OVER (
        PARTITION BY account_id, load_date, media_id, source ORDER BY started_at DESC, run_id DESC
    ) = 1
), titles AS (
    SELECT run_id, media_id, CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> 'name' END AS media_title
    FROM winners
    WHERE source = 'media_metadata'
)
SELECT account_id, load_date, media_id, run_id, media_title,
       CASE WHEN json_type(doc, '$.play_count') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'play_count' AS BIGINT) END AS play_count,
       CASE WHEN json_type(doc, '$.visitors') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'visitors' AS BIGINT) END AS visitors,
       CASE WHEN json_type(doc, '$.hours_watched') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(doc ->> 'hours_watched' AS DOUBLE) END AS hours_watched,
       sha256(media_id || '||' || load_date) AS surrogate_key
FROM winners
JOIN titles USING (run_id, media_id)
WHERE source = 'media_stats'

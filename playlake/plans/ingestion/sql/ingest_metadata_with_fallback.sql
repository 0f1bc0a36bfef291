SELECT run_id, media_id, load_date, ingested_at_utc, json_type(doc) IS DISTINCT FROM 'OBJECT' AS failed,
       CASE WHEN json_type(doc, '$.hashed_id') = 'VARCHAR' THEN doc ->> 'hashed_id' END AS hashed_id,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> 'name' END AS media_title,
       CASE WHEN json_type(doc, '$.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(doc ->> 'duration' AS DOUBLE) END AS duration,
       CASE WHEN failed THEN concat_ws(
           ': ',
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'invalid_json' ELSE 'not_object' END,
           'HTTP ' || http_status, left(body, 1000)
       ) END AS metadata_error
FROM parsed_answers
JOIN stamped_runs USING (run_id)
WHERE source = 'media_metadata'

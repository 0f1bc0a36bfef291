SELECT account_id, path, media_id, load_date,
       CASE WHEN json_type(doc, '$.play_count') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'play_count' AS BIGINT) END AS play_count,
       CASE WHEN json_type(doc, '$.hours_watched') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(doc ->> 'hours_watched' AS DOUBLE) END AS hours_watched,
       CASE WHEN json_type(doc, '$.load_count') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'load_count' AS BIGINT) END AS load_count,
       CASE WHEN json_type(doc, '$.actions') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.actions') AS INTEGER) END AS action_count
FROM raw_documents
WHERE dataset = 'media_stats'

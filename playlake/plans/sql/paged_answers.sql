-- The answers of the paged sources with their envelope and records.
SELECT *,
       CASE WHEN doc IS NULL THEN 'invalid'
            WHEN json_type(doc) = 'ARRAY' THEN 'list'
            ELSE coalesce([name FOR name IN names IF json_array_length(doc, '$.' || name) > 0][1], 'none')
       END AS envelope,
       CASE WHEN envelope = 'none' THEN []
            ELSE CAST(json_extract(doc, CASE WHEN envelope = 'list' THEN '$' ELSE '$.' || envelope END) AS JSON[])
       END AS records,
       CAST(len(records) AS INTEGER) AS record_count
FROM (
    SELECT *, CASE WHEN source = 'media_inventory' THEN ['data', 'items', 'results', 'medias']
                   ELSE ['data', 'items', 'visitors', 'events'] END AS names
    FROM parsed_answers
    WHERE source IN ('media_inventory', 'visitors', 'engagement', 'events')
)

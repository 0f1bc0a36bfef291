SELECT run_id, CAST(records_before + place - 1 AS BIGINT) AS record_index, page,
       CASE WHEN json_type(record, '$.hashed_id') = 'VARCHAR' THEN record ->> 'hashed_id' END AS media_id,
       CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> 'name' END AS media_title
FROM (
    SELECT run_id, page, records_before, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM walked_pages
    WHERE source = 'media_inventory' AND complete
)

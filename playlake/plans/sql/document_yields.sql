-- How many silver rows each raw document of the six datasets gives; none unless it is the newest in its folder.
SELECT account_id, dataset, load_date, media_folder, path, modified_at,
       CASE WHEN row_number() OVER folder > 1 THEN 0
            WHEN dataset = 'media_engagement_curve' THEN coalesce(json_array_length(doc, '$.engagement_data'), 0)
            WHEN dataset = 'media_daily_stats' THEN len(list_distinct([
                coalesce(CAST(try_cast(regexp_extract(r ->> 'date', '^\d{4}-\d{2}-\d{2}') AS DATE) AS VARCHAR), '')
                FOR r IN json_extract(doc, '$.records[*]')]))
            WHEN dataset = 'media_inventory' THEN len(list_distinct([
                CASE WHEN json_type(r, '$.hashed_id') = 'VARCHAR' THEN 'id ' || (r ->> 'hashed_id') ELSE '' END
                FOR r IN json_extract(doc, '$.records[*]')]))
            ELSE 1 END AS silver_rows
FROM raw_documents
WHERE is_known
WINDOW folder AS (PARTITION BY account_id, dataset, load_date, media_folder ORDER BY modified_at DESC, path DESC)

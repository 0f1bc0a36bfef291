WITH keyed AS (
    SELECT account_id, path, dataset,
           nullif(regexp_extract(path, 'load_date=(\d{4}-\d{2}-\d{2})', 1), '') AS load_date,
           regexp_extract(path, 'media_id=([^/]*)', 1) AS encoded,
           CASE WHEN json_type(doc, '$.media_id') = 'VARCHAR' THEN doc ->> 'media_id' END AS file_media_id
    FROM keyed_files
    WHERE path LIKE 'raw/%'
)
SELECT account_id, path, dataset, load_date, coalesce(try(url_decode(encoded)), encoded) AS media_id, file_media_id,
       coalesce(file_media_id <> media_id, false) AS differs
FROM keyed

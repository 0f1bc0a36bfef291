SELECT account_id, path, dataset, load_date, media_id,
       CASE WHEN json_type(doc, '$.ingested_at_utc') = 'VARCHAR' THEN doc ->> 'ingested_at_utc' END AS ingested_at_utc
FROM raw_documents
WHERE is_known

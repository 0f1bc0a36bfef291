-- Without `value_json`, whose layout is open.
WITH layered AS (
    SELECT *, unnest(CASE WHEN is_newest AND dataset IN ('media_stats', 'media_metadata')
                          THEN ['bronze', 'silver'] ELSE ['bronze'] END) AS layer
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id, dataset, load_date, media_folder ORDER BY modified_at DESC, path DESC
        ) = 1 AS is_newest
        FROM raw_documents
        WHERE is_known
    )
), last_values AS (
    SELECT layer, account_id, layered.path, entry.key AS field, dataset, load_date, entry.type AS kind, entry.value
    FROM layered, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY layer, account_id, layered.path, entry.key ORDER BY entry.id DESC) = 1
)
SELECT layer, account_id, path, field, dataset, load_date,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       CASE WHEN json_type = 'number' THEN CAST(value AS DOUBLE) END AS number_value
FROM last_values
ANTI JOIN information_schema.columns ON table_name = dataset AND column_name = field
WHERE kind <> 'NULL'

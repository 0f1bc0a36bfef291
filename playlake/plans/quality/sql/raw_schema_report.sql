WITH sized AS (
    SELECT dataset, load_date, doc, count(*) OVER (PARTITION BY dataset) AS documents FROM raw_documents
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM sized
)
SELECT dataset, field,
       MAP {'VARCHAR': 'string', 'BIGINT': 'integer', 'UBIGINT': 'integer', 'DOUBLE': 'decimal', 'BOOLEAN': 'boolean',
            'ARRAY': 'array', 'OBJECT': 'object', 'NULL': 'null'}[json_type(doc, '/' || field)] AS json_type,
       count(*) AS document_count, count(*) / max(documents) AS share,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM fields
GROUP BY ALL

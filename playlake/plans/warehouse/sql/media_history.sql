WITH described AS (
    SELECT *, to_json(struct_pack(name, duration, status, type)) AS description
    FROM media_metadata
    WHERE metadata_error IS NULL
    QUALIFY row_number() OVER (PARTITION BY media_id, load_date ORDER BY ingested_at_utc DESC) = 1
), changed AS (
    SELECT * FROM described
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY media_id ORDER BY load_date)
)
SELECT media_id, CAST(row_number() OVER timeline AS INTEGER) AS version, name AS media_title, duration, status,
       type AS media_type, CAST(load_date AS DATE) AS valid_from,
       CAST(lead(load_date) OVER timeline AS DATE) AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW timeline AS (PARTITION BY media_id ORDER BY load_date)

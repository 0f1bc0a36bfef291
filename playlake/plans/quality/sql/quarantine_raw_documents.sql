WITH checked AS (
    SELECT *, list_min(
        [name FOR name IN ['play_count', 'play_rate', 'engagement', 'hours_watched', 'visitors', 'duration']
              IF json_type(doc, '$.' || name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]
        || [name FOR name IN ['engagement_data', 'rewatch_data', 'records']
                 IF json_type(doc, '$.' || name) NOT IN ('ARRAY', 'NULL')]
        || [name FOR name IN ['stats'] IF json_type(doc, '$.stats') NOT IN ('OBJECT', 'NULL')]
    ) AS offender
    FROM keyed_files
    WHERE path LIKE 'raw/%' AND path LIKE '%.json'
)
SELECT account_id, path,
       CASE WHEN NOT (is_data_file AND is_known) THEN 'bad_path' WHEN doc IS NULL THEN 'corrupt'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' WHEN offender IS NOT NULL THEN 'off_schema' END AS reason,
       CASE WHEN reason = 'off_schema' THEN offender END AS bad_field
FROM checked
WHERE reason IS NOT NULL

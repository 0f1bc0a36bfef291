-- The two fields of each checkpoint file, null unless they are strings.
SELECT account_id,
       CASE WHEN json_type(doc, '$.last_successful_run_utc') = 'VARCHAR'
            THEN doc ->> 'last_successful_run_utc' END AS stored_run,
       CASE WHEN json_type(doc, '$.last_load_date') = 'VARCHAR' THEN doc ->> 'last_load_date' END AS stored_date
FROM keyed_files
WHERE path = 'state/checkpoint.json'

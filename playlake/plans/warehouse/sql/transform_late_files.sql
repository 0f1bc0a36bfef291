WITH commits AS (
    SELECT account_id, stored_date, modified_at AS committed_at
    FROM stored_checkpoints
    JOIN lake_files USING (account_id)
    WHERE path = 'state/checkpoint.json'
)
SELECT account_id, dataset, load_date, first(path ORDER BY modified_at DESC, path DESC) AS path,
       first(path ORDER BY modified_at DESC, path DESC) FILTER (modified_at <= committed_at) AS previous_path,
       count(*) AS bronze_rows, CAST(sum(silver_rows) AS BIGINT) AS silver_rows
FROM document_yields
JOIN commits USING (account_id)
WHERE load_date <= stored_date
GROUP BY account_id, dataset, load_date, media_folder

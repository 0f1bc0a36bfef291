WITH accounts AS (
    SELECT account_id FROM ingestion_runs UNION SELECT account_id FROM lake_files
), successes AS (
    SELECT account_id, max(ingested_at_utc) AS last_run FROM run_requests WHERE succeeded GROUP BY account_id
)
SELECT account_id, coalesce(last_run, stored_run, '1970-01-01T00:00:00Z') AS last_successful_run_utc,
       coalesce(left(last_run, 10), stored_date, '1970-01-01') AS last_load_date, last_run IS NOT NULL AS advanced
FROM accounts
LEFT JOIN successes USING (account_id)
LEFT JOIN stored_checkpoints USING (account_id)

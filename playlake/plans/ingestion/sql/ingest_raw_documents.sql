WITH inventories AS (
    SELECT run_id, CAST(sum(record_count) AS BIGINT) AS record_count
    FROM walked_pages
    WHERE source = 'media_inventory' AND complete
    GROUP BY run_id
), landings AS (
    SELECT run_id, format('raw/{0}/load_date={1}/media_id={2}/{0}.json', source, load_date, media_id) AS path,
           NULL AS record_count
    FROM run_requests
    WHERE landed
    UNION ALL
    SELECT run_id, format('raw/media_inventory/load_date={}/media_inventory.json', load_date), record_count
    FROM inventories
    JOIN stamped_runs USING (run_id)
)
SELECT account_id, path, run_id, ingested_at_utc, record_count
FROM landings
JOIN stamped_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY account_id, path ORDER BY started_at DESC, run_id DESC) = 1

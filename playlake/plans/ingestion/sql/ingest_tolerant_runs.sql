WITH entries AS (
    SELECT account_id, load_date, media_id, run_id, started_at,
           bool_and(good) OVER (PARTITION BY run_id) AS run_succeeded
    FROM run_requests
    WHERE source = 'media_stats'
    QUALIFY bool_and(good) OVER (PARTITION BY run_id ORDER BY step)
), described AS (
    SELECT DISTINCT run_id, media_id, NOT good AS metadata_failed FROM run_requests WHERE source = 'media_metadata'
), visitors AS (
    SELECT run_id, media_id, count(DISTINCT source) AS sources, sum(record_count) AS records
    FROM walked_pages
    WHERE complete AND source <> 'media_inventory'
    GROUP BY ALL
)
SELECT account_id, load_date, media_id, run_id, run_succeeded, metadata_failed,
       CAST(coalesce(sources, 0) AS INTEGER) AS succeeded_sources, CAST(coalesce(records, 0) AS BIGINT) AS record_count
FROM entries
JOIN described USING (run_id, media_id)
LEFT JOIN visitors USING (run_id, media_id)
QUALIFY row_number() OVER (PARTITION BY account_id, load_date, media_id ORDER BY started_at DESC, run_id DESC) = 1

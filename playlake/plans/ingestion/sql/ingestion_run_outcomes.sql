WITH runs AS (
    SELECT run_id, account_id, CAST(count(DISTINCT media_id) AS INTEGER) AS requested_count,
           CASE WHEN bool_and(good) THEN 'SUCCEEDED' ELSE 'FAILED' END AS state
    FROM run_requests
    GROUP BY run_id, account_id
), failures AS (
    SELECT run_id, media_id AS failed_media_id, source AS failed_source, http_status, left(body, 1000) AS response
    FROM run_requests
    WHERE NOT good
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step) = 1
)
SELECT * FROM runs LEFT JOIN failures USING (run_id)

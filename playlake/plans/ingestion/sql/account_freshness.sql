WITH runs AS (
    SELECT DISTINCT run_id, account_id, started_at, ingested_at_utc, CAST(load_date AS DATE) AS day, succeeded
    FROM run_requests
), judged AS (
    SELECT *, max(day) OVER () AS newest_day,
           bool_or(succeeded) OVER (PARTITION BY account_id ORDER BY started_at DESC, run_id DESC) AS made_good
    FROM runs
)
SELECT account_id, count(*) AS run_count, count(*) FILTER (NOT succeeded) AS failed_count,
       count(*) FILTER (NOT made_good) AS failures_in_a_row,
       max(ingested_at_utc) FILTER (succeeded) AS last_successful_run_utc,
       CAST(max(newest_day) - max(day) FILTER (succeeded) AS INTEGER) AS days_behind
FROM judged
GROUP BY account_id

SELECT source, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS request_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       count(*) FILTER (http_status = 429) AS throttled_count,
       count(DISTINCT run_id) FILTER (http_status IS DISTINCT FROM 200) AS failed_runs,
       10 * failed_count >= request_count AS alert
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY source, hour_start

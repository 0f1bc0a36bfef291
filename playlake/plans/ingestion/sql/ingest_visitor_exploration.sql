WITH endpoints AS (
    SELECT DISTINCT run_id, media_id, source FROM paged_answers WHERE source <> 'media_inventory'
), walks AS (
    SELECT e.*, coalesce(bool_or(complete), false) AS ok, CAST(sum(record_count) AS BIGINT) AS found,
           CAST(count(record_count) + 1 AS INTEGER) AS next_page,
           max(concat_ws(': ', CASE WHEN http_status IS NULL THEN 'no_answer'
                                    WHEN http_status <> 200 THEN 'http_error' ELSE 'invalid_json' END,
                         'HTTP ' || http_status, left(body, 1000))) FILTER (envelope = 'invalid') AS message
    FROM endpoints AS e
    LEFT JOIN walked_pages AS p
      ON e.run_id = p.run_id AND e.source = p.source AND e.media_id IS NOT DISTINCT FROM p.media_id
    GROUP BY ALL
)
SELECT run_id, media_id, source, load_date, CASE WHEN ok THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN ok THEN found END AS record_count, CASE WHEN ok THEN least(found, 500) END AS kept_count,
       CASE WHEN NOT ok THEN next_page END AS failed_page,
       CASE WHEN NOT ok THEN coalesce(message, 'no answer was captured') END AS error
FROM walks
JOIN stamped_runs USING (run_id)

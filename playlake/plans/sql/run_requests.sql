-- Every per-media request of every run, in order, with its answer and whether all up to it were good.
WITH entries AS (
    SELECT *, regexp_replace(unnest(string_split(media_ids, ',')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS media_id,
           generate_subscripts(string_split(media_ids, ','), 1) AS entry
    FROM stamped_runs
), requests AS (
    SELECT *, 5 * entry + unnest(range(5)) AS step,
           unnest(['media_stats', 'media_metadata', 'media_engagement_curve', 'media_daily_stats',
                   'media_aggregated_stats']) AS source
    FROM entries
), judged AS (
    SELECT requests.*, http_status, body, doc,
           doc IS NOT NULL AND (source = 'media_daily_stats' OR json_type(doc) = 'OBJECT') AS good
    FROM requests
    LEFT JOIN parsed_answers USING (run_id, source, media_id)
)
SELECT *, bool_and(good) OVER (PARTITION BY run_id ORDER BY step) AS landed,
       bool_and(good) OVER (PARTITION BY run_id) AS succeeded
FROM judged

WITH dated AS (
    SELECT account_id, dataset, load_date,
           max(load_date) FILTER (dataset = 'media_stats') OVER (PARTITION BY account_id) AS stats_load_date
    FROM keyed_files
    WHERE regexp_matches(path, '^raw/[^/]+/load_date=\d{4}-\d{2}-\d{2}/')
)
SELECT account_id, dataset, max(load_date) AS latest_load_date, count(DISTINCT load_date) AS date_count,
       stats_load_date, count(*) FILTER (load_date = stats_load_date) > 0 AS has_stats_date
FROM dated
GROUP BY account_id, dataset, stats_load_date

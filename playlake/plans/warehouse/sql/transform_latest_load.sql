WITH newest AS (
    SELECT account_id, max(load_date) AS load_date
    FROM keyed_files
    WHERE regexp_matches(path, '^raw/media_stats/load_date=\d{4}-\d{2}-\d{2}/')
    GROUP BY account_id
), counts AS (
    SELECT dataset, count(*) AS documents, sum(silver_rows) AS flattened
    FROM document_yields
    JOIN newest USING (account_id, load_date)
    GROUP BY dataset
), lake_tables AS (
    SELECT dataset, unnest(['bronze', 'silver', 'gold']) AS layer
    FROM unnest(['media_stats', 'media_metadata', 'media_engagement_curve', 'media_daily_stats',
                 'media_aggregated_stats', 'media_inventory']) AS datasets(dataset)
)
SELECT layer, dataset,
       CAST(coalesce(CASE layer WHEN 'bronze' THEN documents ELSE flattened END, 0) AS BIGINT) AS row_count
FROM lake_tables
LEFT JOIN counts USING (dataset)
WHERE NOT (layer = 'gold' AND dataset = 'media_aggregated_stats')

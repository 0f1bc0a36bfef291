WITH facts AS (
    SELECT 'main' AS mart, media_id, load_date FROM stats_snapshots
    UNION ALL SELECT 'curve', media_id, load_date FROM curve_seconds
    UNION ALL SELECT 'daily', media_id, load_date FROM daily_facts
), shown AS (
    SELECT mart, load_date, name AS media_title FROM facts LEFT JOIN metadata_snapshots USING (media_id, load_date)
    UNION ALL SELECT 'inventory', load_date, media_title FROM inventory_snapshots
), load_dates AS (
    SELECT load_date FROM media_stats
    UNION SELECT load_date FROM media_metadata
    UNION SELECT load_date FROM media_engagement_curve
    UNION SELECT load_date FROM media_daily_stats
    UNION SELECT load_date FROM media_inventory
), readings AS (
    SELECT load_number, unnest(['main', 'curve', 'daily', 'inventory']) AS mart,
           (SELECT max(load_date) FROM load_dates) AS last_date
    FROM unnest([1, 2]) AS loads(load_number)
)
SELECT load_number, readings.mart, count(load_date) AS row_count, count(media_title) AS titled_rows,
       max(load_date) AS newest_load_date
FROM readings
LEFT JOIN shown ON readings.mart = shown.mart AND (load_number = 2 OR load_date < last_date)
GROUP BY ALL

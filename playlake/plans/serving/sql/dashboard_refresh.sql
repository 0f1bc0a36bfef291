WITH shown AS (
    SELECT * FROM main_rows WHERE media_title IS NOT NULL
), passing AS (
    SELECT media_id, load_date
    FROM metadata_snapshots
    WHERE name IN (SELECT media_title FROM shown) AND load_date IN (SELECT load_date FROM media_stats)
)
SELECT 'kpis' AS panel, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'preview', count(*) FROM shown
UNION ALL SELECT 'metadata', count(DISTINCT (media_id, media_title, duration, status, media_type)) FROM shown
UNION ALL SELECT 'trend', count(DISTINCT load_date) FROM shown
UNION ALL SELECT 'plays_by_title', count(DISTINCT media_title) FROM shown
UNION ALL SELECT 'visitors_by_title', count(DISTINCT media_title) FROM shown
UNION ALL SELECT 'curve', count(*) FROM curve_seconds JOIN passing USING (media_id, load_date)
UNION ALL SELECT 'daily', count(*) FROM daily_facts JOIN passing USING (media_id, load_date)
UNION ALL SELECT 'inventory', count(*) FROM inventory_snapshots

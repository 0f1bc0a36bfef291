SELECT 'bronze_media_stats' AS table_name, count(*) AS row_count FROM media_stats
UNION ALL SELECT 'silver_media_stats', count(*) FROM stats_snapshots
UNION ALL SELECT 'gold_fact_media_engagement', count(*) FROM stats_snapshots
UNION ALL SELECT 'dim_media', count(*) FROM metadata_snapshots
UNION ALL SELECT 'gold_fact_engagement_curve', count(*) FROM curve_seconds
UNION ALL SELECT 'gold_fact_media_daily_stats', count(*) FROM daily_facts
UNION ALL SELECT 'gold_dim_media_inventory', count(*) FROM inventory_snapshots

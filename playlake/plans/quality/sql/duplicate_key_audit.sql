WITH tallies AS (
    SELECT 'fact_media_engagement' AS table_name, count(*) AS copies FROM media_stats GROUP BY media_id, load_date
    UNION ALL
    SELECT 'dim_media', count(*) FROM media_metadata GROUP BY media_id, hashed_id
    UNION ALL
    SELECT 'fact_engagement_curve', count(*)
    FROM (SELECT media_id, load_date, generate_subscripts(engagement_data, 1) AS place FROM media_engagement_curve)
    GROUP BY media_id, load_date, place
    UNION ALL
    SELECT 'fact_media_daily_stats', count(*) FROM day_records GROUP BY media_id, stat_date
    UNION ALL
    SELECT 'dim_media_inventory', count(*) FROM inventory_records GROUP BY media_id, load_date
    UNION ALL
    SELECT unnest(['fact_media_engagement', 'dim_media', 'fact_engagement_curve', 'fact_media_daily_stats',
                   'dim_media_inventory']), 0
)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS row_count, count(*) FILTER (copies > 0) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, max(copies) AS max_copies
FROM tallies
GROUP BY table_name

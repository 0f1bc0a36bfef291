WITH documents AS (
    SELECT 'media_stats' AS dataset, media_id, load_date, ingested_at_utc FROM stats_snapshots
    UNION ALL SELECT 'media_metadata', media_id, load_date, ingested_at_utc FROM metadata_snapshots
    UNION ALL SELECT 'media_engagement_curve', media_id, load_date, ingested_at_utc FROM curve_snapshots
    UNION ALL SELECT 'media_daily_stats', media_id, load_date, ingested_at_utc FROM daily_snapshots
    UNION ALL SELECT 'media_aggregated_stats', media_id, load_date, ingested_at_utc FROM aggregated_snapshots
), loads AS (
    SELECT media_id, load_date, list(dataset) AS present, CAST(count(DISTINCT ingested_at_utc) AS INTEGER) AS run_count
    FROM documents
    GROUP BY media_id, load_date
)
SELECT media_id, load_date, CAST(len(present) AS INTEGER) AS present_count,
       coalesce(array_to_string([
           name FOR name IN ['media_aggregated_stats', 'media_daily_stats', 'media_engagement_curve', 'media_metadata',
                             'media_stats'] IF NOT list_contains(present, name)
       ], ','), '') AS missing,
       run_count
FROM loads
WHERE present_count < 5 OR run_count > 1

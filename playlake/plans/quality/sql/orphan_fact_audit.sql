WITH facts AS (
    SELECT 'media_stats' AS dataset, media_id, load_date FROM media_stats
    UNION SELECT 'media_engagement_curve', media_id, load_date FROM media_engagement_curve
    UNION SELECT 'media_daily_stats', media_id, load_date FROM media_daily_stats
)
SELECT dataset, media_id, load_date,
       CASE WHEN ingested_at_utc IS NULL THEN 'no_metadata' WHEN metadata_error IS NOT NULL THEN 'metadata_error'
            ELSE 'null_title' END AS reason,
       media_id IN (SELECT media_id FROM metadata_snapshots WHERE name IS NOT NULL) AS titled_elsewhere
FROM facts
LEFT JOIN metadata_snapshots USING (media_id, load_date)
WHERE name IS NULL

-- Each day as the last run of each load date reported it.
SELECT media_id, load_date, stat_date, load_count, play_count, hours_watched
FROM day_records
SEMI JOIN daily_snapshots USING (media_id, load_date, ingested_at_utc)
QUALIFY row_number() OVER (PARTITION BY media_id, load_date, stat_date ORDER BY place DESC) = 1

SELECT s.media_id, s.load_date, play_count, visitors, name AS media_title, duration, type AS media_type,
       d.load_date AS described_on,
       CAST(CAST(s.load_date AS DATE) - CAST(d.load_date AS DATE) AS INTEGER) AS age_days
FROM stats_snapshots AS s
LEFT JOIN media_metadata AS d ON d.media_id = s.media_id AND d.load_date <= s.load_date AND d.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.media_id, s.load_date ORDER BY d.load_date DESC, d.ingested_at_utc DESC) = 1

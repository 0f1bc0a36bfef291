-- Every day record of every document, with its place in the list and its date, null if unreadable.
SELECT media_id, load_date, ingested_at_utc, place, record.load_count, record.play_count, record.hours_watched,
       CASE WHEN regexp_matches(record.date, '^\d{4}-\d{2}-\d{2}') AND record.date NOT LIKE '0000%'
            THEN try_cast(left(record.date, 10) AS DATE) END AS stat_date
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM media_daily_stats)

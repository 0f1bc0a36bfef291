SELECT account_id, dataset, load_date, count(*) AS file_count, count(*) FILTER (days_late > 0) AS late_count,
       CAST(max(days_late) AS INTEGER) AS max_days_late
FROM (
    SELECT *, CAST(make_timestamp(epoch_us(modified_at)) AS DATE) - try_cast(load_date AS DATE) AS days_late
    FROM keyed_files
    WHERE is_data_file
)
GROUP BY ALL
HAVING late_count > 0

-- The newest record of each media and readable day.
SELECT *, min(load_date) OVER (PARTITION BY media_id, stat_date) AS first_load_date
FROM day_records
WHERE stat_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY media_id, stat_date ORDER BY load_date DESC, ingested_at_utc DESC, place DESC
) = 1

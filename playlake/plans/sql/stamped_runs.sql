-- The runs with their UTC day and start as text.
SELECT *, strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%SZ') AS ingested_at_utc,
       left(ingested_at_utc, 10) AS load_date
FROM ingestion_runs

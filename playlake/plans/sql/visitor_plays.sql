-- Each event with a visitor and a time, once, with that time in UTC.
SELECT DISTINCT ON (event_id) *, make_timestamp(epoch_us(occurred_at)) AS played_at
FROM visitor_events
WHERE visitor_id IS NOT NULL AND occurred_at IS NOT NULL

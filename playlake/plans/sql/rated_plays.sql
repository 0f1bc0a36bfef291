-- Each event once, with the share watched if that is valid.
SELECT DISTINCT ON (event_id) *, CASE WHEN percent_viewed BETWEEN 0 AND 1 THEN percent_viewed END AS share
FROM visitor_events

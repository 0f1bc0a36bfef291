-- The distinct answers, with the body as JSON if the status is 200 and the body is valid.
SELECT *, CASE WHEN http_status = 200 THEN try_cast(body AS JSON) END AS doc
FROM (SELECT DISTINCT * FROM api_responses)

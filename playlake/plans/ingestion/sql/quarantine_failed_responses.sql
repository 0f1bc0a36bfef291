SELECT run_id, source, media_id, page, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            ELSE 'invalid_json' END AS reason,
       left(body, 1000) AS response,
       source IN ('media_stats', 'media_metadata', 'media_engagement_curve', 'media_daily_stats',
                  'media_aggregated_stats') AS fatal
FROM parsed_answers
WHERE doc IS NULL

WITH points AS (
    SELECT len(engagement_data) AS n, CAST(step AS INTEGER) AS "percent", engagement_data[1] AS opening,
           engagement_data[1 + (n - 1) * step // 100] AS point
    FROM (SELECT engagement_data, unnest(generate_series(0, 100, 5)) AS step FROM current_curves)
)
SELECT CASE WHEN n < 60 THEN 'short' WHEN n < 300 THEN 'medium' WHEN n < 1200 THEN 'long'
            ELSE 'extended' END AS length_band,
       "percent", count(*) AS media_count, avg(point / opening) AS avg_retention,
       sum(point) / sum(opening) AS weighted_retention
FROM points
WHERE opening > 0 AND point IS NOT NULL
GROUP BY ALL

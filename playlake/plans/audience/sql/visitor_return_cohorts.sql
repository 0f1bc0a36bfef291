WITH members AS (
    SELECT visitor_id, CAST(date_trunc('week', min(played_at)) AS DATE) AS cohort_week
    FROM visitor_plays
    GROUP BY visitor_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week
)
SELECT cohort_week, CAST((CAST(played_at AS DATE) - cohort_week) // 7 AS INTEGER) AS weeks_later,
       count(DISTINCT visitor_id) AS active_visitors, cohort_size, active_visitors / cohort_size AS return_rate
FROM visitor_plays
JOIN members USING (visitor_id)
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size

WITH marked AS (
    SELECT *, coalesce(engagement_value > 0 AND 10 * rewatch_value >= engagement_value, false) AS replayed
    FROM curve_seconds
), stretches AS (
    SELECT *, count(*) FILTER (NOT replayed) OVER (PARTITION BY media_id, load_date ORDER BY second_index) AS breaks
    FROM marked
)
SELECT media_id, load_date, min(second_index) AS start_second, max(second_index) AS end_second,
       sum(rewatch_value) AS rewatch_total, sum(rewatch_value) / sum(engagement_value) AS rewatch_share,
       first(second_index ORDER BY rewatch_value DESC, second_index) AS peak_second
FROM stretches
WHERE replayed
GROUP BY media_id, load_date, breaks
HAVING count(*) >= 3

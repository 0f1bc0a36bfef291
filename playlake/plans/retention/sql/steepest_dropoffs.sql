SELECT *, CASE WHEN viewers_before > 0 THEN viewers_lost / viewers_before END AS lost_share
FROM (
    SELECT media_id, load_date, second_index AS start_second, engagement_value AS viewers_before,
           engagement_value - lead(engagement_value, 5) OVER curve AS viewers_lost
    FROM curve_seconds
    WINDOW curve AS (PARTITION BY media_id, load_date ORDER BY second_index)
)
WHERE start_second >= 10 AND viewers_lost > 0
QUALIFY row_number() OVER (PARTITION BY media_id, load_date ORDER BY viewers_lost DESC, start_second) = 1

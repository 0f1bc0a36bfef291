SELECT media_id, load_date, second_index, engagement_value,
       CASE WHEN first_value(engagement_value) OVER curve > 0
            THEN engagement_value / first_value(engagement_value) OVER curve END AS retention,
       lag(engagement_value) OVER curve - engagement_value AS drop_off
FROM curve_seconds
WINDOW curve AS (PARTITION BY media_id, load_date ORDER BY second_index)

SELECT media_id, load_date, CAST(count(*) AS INTEGER) AS point_count,
       exp(regr_intercept(ln(engagement_value), second_index)) AS start_viewers,
       exp(regr_slope(ln(engagement_value), second_index)) AS keep_rate
FROM curve_seconds
WHERE engagement_value > 0
GROUP BY media_id, load_date
HAVING count(*) >= 10

SELECT media_id, load_date,
       CAST(row_number() OVER (
           PARTITION BY media_id, load_date ORDER BY rewatch_value DESC, second_index
       ) AS INTEGER) AS hotspot_rank,
       second_index, rewatch_value, engagement_value,
       CASE WHEN engagement_value > 0 THEN rewatch_value / engagement_value END AS rewatch_share
FROM curve_seconds
WHERE rewatch_value > 0
QUALIFY hotspot_rank <= 3

-- Every second of every curve snapshot.
SELECT media_id, load_date, CAST(generate_subscripts(engagement_data, 1) - 1 AS INTEGER) AS second_index, engagement,
       unnest(engagement_data) AS engagement_value, unnest(rewatch_data[1:len(engagement_data)]) AS rewatch_value
FROM curve_snapshots
WHERE len(engagement_data) > 0

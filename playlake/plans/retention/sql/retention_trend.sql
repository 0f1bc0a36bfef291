WITH curves AS (
    SELECT media_id, load_date, engagement_data AS v, len(engagement_data) - 1 AS last_second
    FROM curve_snapshots
    WHERE engagement_data[1] > 0
), milestones AS (
    SELECT media_id, load_date, v[1 + last_second // 4] / v[1] AS retention_25,
           v[1 + last_second // 2] / v[1] AS retention_50, v[1 + 3 * last_second // 4] / v[1] AS retention_75,
           v[-1] / v[1] AS completion,
           CAST([i FOR i IN range(len(v)) IF 2 * v[i + 1] < v[1]][1] AS INTEGER) AS half_life_second
    FROM curves
)
SELECT *, lag(load_date) OVER loads AS previous_load_date, lag(completion) OVER loads AS previous_completion
FROM milestones
WINDOW loads AS (PARTITION BY media_id ORDER BY load_date)

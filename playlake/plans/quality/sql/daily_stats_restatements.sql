WITH reports AS (
    SELECT * FROM daily_facts WHERE play_count IS NOT NULL AND stat_date < CAST(load_date AS DATE)
)
SELECT later.media_id, later.stat_date, later.load_date, earlier.load_date AS previous_load_date, later.play_count,
       earlier.play_count AS previous_play_count, later.play_count - earlier.play_count AS play_change
FROM reports AS later
ASOF JOIN reports AS earlier
  ON later.media_id = earlier.media_id AND later.stat_date = earlier.stat_date AND later.load_date > earlier.load_date
WHERE play_change <> 0

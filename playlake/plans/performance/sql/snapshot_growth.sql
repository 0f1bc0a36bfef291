SELECT later.media_id, later.load_date, earlier.load_date AS previous_load_date,
       CAST(CAST(later.load_date AS DATE) - CAST(earlier.load_date AS DATE) AS INTEGER) AS days_between,
       later.play_count - earlier.play_count AS new_plays, later.visitors - earlier.visitors AS new_visitors,
       later.hours_watched - earlier.hours_watched AS new_hours, new_plays / days_between AS plays_per_day,
       coalesce(new_plays < 0 OR new_visitors < 0, false) AS went_backwards
FROM stats_snapshots AS later
ASOF JOIN stats_snapshots AS earlier ON later.media_id = earlier.media_id AND later.load_date > earlier.load_date

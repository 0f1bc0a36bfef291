SELECT media_id, stat_date, load_date, first_load_date, load_count, play_count, hours_watched,
       sha256(concat_ws('||', media_id, stat_date)) AS daily_surrogate_key
FROM current_days

SELECT *, sha256(concat_ws('||', media_id, stat_date)) AS daily_surrogate_key FROM daily_facts

SELECT DISTINCT media_id, media_title, duration, status, media_type FROM main_rows WHERE media_title IS NOT NULL

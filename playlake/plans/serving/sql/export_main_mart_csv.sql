SELECT row_number() OVER (ORDER BY load_date DESC, media_id) - 1 AS row_index, *
FROM main_rows
WHERE media_title IS NOT NULL

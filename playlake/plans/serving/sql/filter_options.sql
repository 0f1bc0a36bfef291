SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS option_rank
FROM (
    SELECT 'media_title' AS filter_name, media_title AS option_value FROM main_rows WHERE media_title IS NOT NULL
    UNION
    SELECT 'load_date', load_date FROM media_stats
)

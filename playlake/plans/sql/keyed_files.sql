-- All files with their content as JSON, where it is valid, and the keys that a data file's path has.
SELECT *, try_cast(content AS JSON) AS doc, split_part(path, '/', 2) AS dataset,
       split_part(path, '/', 3)[11:] AS load_date,
       CASE WHEN dataset <> 'media_inventory' THEN split_part(path, '/', 4)[10:] END AS media_folder,
       coalesce(try(url_decode(media_folder)), media_folder) AS media_id,
       regexp_full_match(
           path,
           'raw/[^/]+/load_date=\d{4}-\d{2}-\d{2}/'
           || CASE WHEN dataset = 'media_inventory' THEN '' ELSE 'media_id=[^/]+/' END || '[^/]+\.json'
       ) AS is_data_file,
       dataset IN ('media_stats', 'media_metadata', 'media_engagement_curve', 'media_daily_stats',
                   'media_aggregated_stats', 'media_inventory') AS is_known
FROM lake_files

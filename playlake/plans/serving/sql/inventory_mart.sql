SELECT media_id, media_title, duration, status, media_type, archived, folder_name, section,
       make_timestamp(coalesce(
           epoch_us(try_strptime(COLUMNS('^(created|updated)_at$'), '%Y-%m-%dT%H:%M:%S%z')),
           epoch_us(try_cast(COLUMNS('^(created|updated)_at$') AS TIMESTAMP))
       )) AS '\0',
       load_date
FROM inventory_snapshots

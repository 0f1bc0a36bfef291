SELECT row_number() OVER (
           ORDER BY coalesce(epoch_us(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S%z')),
                             epoch_us(try_cast(updated_at AS TIMESTAMP))) DESC NULLS LAST,
                    load_date DESC, media_id NULLS LAST
       ) - 1 AS row_index,
       media_id, media_title, duration, status, media_type, archived, folder_name, section, created_at, updated_at,
       load_date
FROM inventory_snapshots

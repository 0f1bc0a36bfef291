SELECT *, sha256(concat_ws('||', media_id, load_date)) AS media_inventory_surrogate_key FROM inventory_snapshots

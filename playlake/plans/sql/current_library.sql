-- The newest inventory record of each media.
SELECT *
FROM inventory_records
WHERE media_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY media_id ORDER BY load_date DESC, ingested_at_utc DESC, account_id DESC, place DESC
) = 1

-- One inventory record per media and load date.
SELECT * EXCLUDE (account_id, ingested_at_utc, place)
FROM inventory_records
QUALIFY row_number() OVER (
    PARTITION BY media_id, load_date ORDER BY ingested_at_utc DESC, account_id DESC, place DESC
) = 1

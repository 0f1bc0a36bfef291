WITH listings AS (
    SELECT account_id, load_date, max(ingested_at_utc) AS ingested_at_utc,
           lag(load_date) OVER (PARTITION BY account_id ORDER BY load_date) AS previous_load_date
    FROM media_inventory
    GROUP BY account_id, load_date
), listed AS (
    SELECT * FROM inventory_records
    SEMI JOIN listings USING (account_id, load_date, ingested_at_utc)
    WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, load_date, media_id ORDER BY place DESC) = 1
), carried AS (
    SELECT listed.* REPLACE (listings.load_date AS load_date)
    FROM listed
    JOIN listings ON listed.account_id = listings.account_id AND listed.load_date = listings.previous_load_date
), compared AS (
    SELECT account_id, load_date, media_id,
           CASE WHEN a.place IS NULL THEN 'added' WHEN b.place IS NULL THEN 'removed' ELSE 'edited' END AS change,
           concat_ws(',', CASE WHEN a.archived IS DISTINCT FROM b.archived THEN 'archived' END,
                     CASE WHEN a.duration IS DISTINCT FROM b.duration THEN 'duration' END,
                     CASE WHEN a.folder_hashed_id IS DISTINCT FROM b.folder_hashed_id THEN 'folder' END,
                     CASE WHEN a.media_title IS DISTINCT FROM b.media_title THEN 'name' END,
                     CASE WHEN a.section IS DISTINCT FROM b.section THEN 'section' END,
                     CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END) AS edits
    FROM carried AS a
    FULL JOIN listed AS b USING (account_id, load_date, media_id)
)
SELECT account_id, load_date, media_id, previous_load_date, change,
       CASE WHEN change = 'edited' THEN edits END AS changed_fields
FROM compared
JOIN listings USING (account_id, load_date)
WHERE previous_load_date IS NOT NULL AND (change <> 'edited' OR edits <> '')

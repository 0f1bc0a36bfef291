-- Every record of every listing, flattened.
SELECT account_id, ingested_at_utc, place, r.hashed_id AS media_id, load_date, r.id AS source_id,
       r.name AS media_title, r.duration, r.created AS created_at, r.updated AS updated_at, r.status,
       r.type AS media_type, r.archived, r.folder.name AS folder_name, r.folder.hashed_id AS folder_hashed_id,
       r.section, r.thumbnail.url AS thumbnail_url
FROM (SELECT *, unnest(records) AS r, generate_subscripts(records, 1) AS place FROM media_inventory)

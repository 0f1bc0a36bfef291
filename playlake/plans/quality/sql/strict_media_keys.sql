SELECT media_id, hashed_id, count(*) AS snapshot_count, sha256(concat_ws('||', media_id, hashed_id)) AS lenient_key,
       sha256(media_id || '||' || hashed_id) AS strict_key, count(*) OVER (PARTITION BY media_id) AS keys_of_media
FROM metadata_snapshots
GROUP BY media_id, hashed_id

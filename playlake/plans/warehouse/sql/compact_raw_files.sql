-- The number of archive files depends on the cluster's settings, and is left out.
SELECT dataset, load_date, count(*) AS file_count, count(DISTINCT account_id) AS account_count,
       CAST(sum(strlen(content)) AS BIGINT) AS content_bytes,
       make_timestamp(max(epoch_us(modified_at))) AS last_modified_at
FROM keyed_files
WHERE is_data_file
GROUP BY dataset, load_date

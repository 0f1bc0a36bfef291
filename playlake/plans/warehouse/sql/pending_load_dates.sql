SELECT account_id, dataset, load_date, coalesce(stored_date, '1970-01-01') AS checkpoint_date,
       stored_date IS NULL AS used_default, count(*) AS file_count,
       make_timestamp(max(epoch_us(modified_at))) AS last_modified_at
FROM keyed_files
LEFT JOIN stored_checkpoints USING (account_id)
WHERE is_data_file AND load_date > checkpoint_date
GROUP BY ALL

SELECT dataset, load_date, count(*) AS bronze_rows, CAST(sum(silver_rows) AS BIGINT) AS silver_rows
FROM document_yields
LEFT JOIN stored_checkpoints USING (account_id)
WHERE load_date > coalesce(stored_date, '1970-01-01')
GROUP BY dataset, load_date

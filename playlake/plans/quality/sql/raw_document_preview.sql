SELECT dataset, account_id, path, make_timestamp(epoch_us(modified_at)) AS modified_at, content,
       CAST(row_number() OVER (
           PARTITION BY dataset ORDER BY raw_documents.modified_at DESC, account_id, path
       ) AS INTEGER) AS preview_rank
FROM raw_documents
QUALIFY preview_rank <= 5

SELECT run_id, source, media_id, page, envelope, record_count FROM paged_answers WHERE http_status = 200

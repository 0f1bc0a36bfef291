-- The pages that a client reaches, going on from page 1 while pages are full, and whether it comes to a short one.
WITH reached AS (
    SELECT *, coalesce(sum(record_count) OVER earlier, 0) AS records_before
    FROM paged_answers
    WHERE page >= 1
    WINDOW earlier AS (
        PARTITION BY run_id, source, media_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) FILTER (record_count >= 100) OVER earlier = page - 1
)
SELECT *, coalesce(bool_or(record_count < 100) OVER (PARTITION BY run_id, source, media_id), false) AS complete
FROM reached

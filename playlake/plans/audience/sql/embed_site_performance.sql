WITH hosts AS (
    SELECT *, CASE WHEN split_part(lower(embed_url), '://', 1) IN ('http', 'https') THEN split_part(
        string_split(regexp_split_to_array(lower(embed_url), '[/?#]')[3], '@')[-1], ':', 1
    ) END AS host
    FROM rated_plays
)
SELECT media_id, nullif(regexp_replace(host, '^www\.', ''), '') AS site, count(*) AS play_count,
       count(DISTINCT visitor_id) AS visitor_count, avg(share) AS avg_share,
       avg(CAST(share = 1 AS INTEGER)) AS completion_rate
FROM hosts
GROUP BY ALL

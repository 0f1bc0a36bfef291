WITH pairs AS (
    SELECT load_date, count(DISTINCT (media_id, facts.ingested_at_utc)) AS fact_rows,
           count(DISTINCT media_id) AS media_count, count(*) AS joined_rows,
           count(*) - count(descriptions.ingested_at_utc) AS unmatched_rows,
           CAST(coalesce(sum(play_count), 0) AS BIGINT) AS joined_plays
    FROM (SELECT DISTINCT * FROM media_stats) AS facts
    LEFT JOIN (SELECT DISTINCT * FROM media_metadata) AS descriptions USING (media_id, load_date)
    GROUP BY load_date
), truth AS (
    SELECT load_date, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS true_plays
    FROM stats_snapshots
    GROUP BY load_date
)
SELECT *, joined_plays / nullif(true_plays, 0) AS inflation FROM pairs JOIN truth USING (load_date)

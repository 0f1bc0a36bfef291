SELECT media_id, load_date, play_count AS stats_plays, a.stats.plays AS aggregated_plays,
       play_count - a.stats.plays AS play_gap, s.visitors - a.stats.visitors AS visitor_gap,
       CASE WHEN a.ingested_at_utc IS NULL THEN 'only_stats' WHEN s.ingested_at_utc IS NULL THEN 'only_aggregated'
            WHEN coalesce(play_gap, 0) <> 0 OR coalesce(visitor_gap, 0) <> 0 THEN 'different'
            WHEN play_gap + visitor_gap IS NULL THEN 'incomplete' ELSE 'equal' END AS verdict
FROM stats_snapshots AS s
FULL JOIN aggregated_snapshots AS a USING (media_id, load_date)

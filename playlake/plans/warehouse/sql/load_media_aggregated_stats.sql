SELECT media_id, load_date, id AS source_id, hashed_id, name AS media_title, stats.pageLoads AS page_loads,
       stats.visitors, stats.percentOfVisitorsClickingPlay AS percent_visitors_clicking_play, stats.plays,
       stats.averagePercentWatched AS average_percent_watched
FROM aggregated_snapshots

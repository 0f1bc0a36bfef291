SELECT media_id, load_date, stats.pageLoads AS page_loads, stats.visitors AS visitors, stats.plays AS plays,
       CASE WHEN page_loads > 0 THEN visitors / page_loads END AS visitors_per_load,
       CASE WHEN visitors > 0 THEN plays / visitors END AS plays_per_visitor,
       visitors * stats.percentOfVisitorsClickingPlay / 100 AS playing_visitors,
       plays * stats.averagePercentWatched / 100 AS full_play_equivalents
FROM aggregated_snapshots

SELECT 'top_routes' AS report, count(*) AS n_lines FROM $live_top_routes
UNION ALL SELECT 'idle_alerts', count(*) FROM $live_idle_sum_alerts
UNION ALL SELECT 'route_tips', count(*) FROM $live_route_tip_totals
UNION ALL SELECT 'best_taxi', count(*) FROM $live_best_tipped_taxi

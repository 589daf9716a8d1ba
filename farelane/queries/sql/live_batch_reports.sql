WITH trips AS $message_trips,
routes AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, received_at) AS batch_start FROM $keyed_trips
),
entries AS (
    SELECT batch_start + INTERVAL 5 MINUTE AS batch_end, 'route_tips' AS report, route_key AS item,
        max(CASE WHEN in_bounds THEN tip_amount ELSE 0 END) AS value
    FROM routes GROUP BY ALL
    UNION ALL
    SELECT batch_start + to_minutes(5 * step), 'top_routes', route_key, count_if(in_bounds)
    FROM (SELECT *, unnest(range(1, 7)) AS step FROM routes) GROUP BY ALL
    UNION ALL
    SELECT time_bucket(INTERVAL 30 MINUTE, received_at) + INTERVAL 30 MINUTE, 'best_taxi',
        medallion, sum(tip_cents) / 100e0
    FROM $priced_trips GROUP BY ALL
)
SELECT batch_end, report,
    row_number() OVER (PARTITION BY batch_end, report ORDER BY value DESC, item) AS rank,
    item, value
FROM entries
QUALIFY report = 'route_tips' OR rank <= CASE report WHEN 'top_routes' THEN 10 ELSE 1 END

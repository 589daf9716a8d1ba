SELECT time_bucket(INTERVAL 5 MINUTE, dropoff_datetime) AS window_start, route_key,
    max(CASE WHEN in_bounds THEN tip_amount ELSE 0 END) AS max_tip
FROM $keyed_trips
WHERE dropoff_datetime IS NOT NULL AND isfinite(tip_amount)
GROUP BY ALL

SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_trips DESC, route_key)::INT AS rank,
    route_key, n_trips
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, dropoff_datetime) - to_minutes(back) AS window_start,
        route_key, sum(in_bounds::INT)::BIGINT AS n_trips
    FROM (SELECT *, unnest(range(0, 30, 5)) AS back FROM $keyed_trips)
    WHERE dropoff_datetime IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10

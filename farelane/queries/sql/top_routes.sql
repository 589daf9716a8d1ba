SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_trips DESC, route)::INT AS rank,
    start_cell_x, start_cell_y, ending_cell_x, ending_cell_y, n_trips
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) AS window_start, route,
        start_cell_x, start_cell_y, ending_cell_x, ending_cell_y, count(*) AS n_trips
    FROM $coarse_trips WHERE dropoff_datetime IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10

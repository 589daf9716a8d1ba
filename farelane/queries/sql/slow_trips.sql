SELECT seq, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
    count(*) OVER (PARTITION BY route) AS n_trips,
    median(trip_time_in_secs) OVER (PARTITION BY route) AS median_secs,
    trip_time_in_secs / median_secs AS slowdown
FROM $coarse_trips
WHERE isfinite(trip_time_in_secs) AND trip_time_in_secs > 0
QUALIFY n_trips >= 5 AND trip_time_in_secs > 2 * median_secs

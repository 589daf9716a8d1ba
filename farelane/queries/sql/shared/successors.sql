WITH kept AS (
    SELECT seq, medallion, dropoff_datetime, trip_time_in_secs, start_cell_x, start_cell_y,
        row_number() OVER (ORDER BY dropoff_datetime, seq) AS nth
    FROM $coarse_trips
    WHERE medallion IS NOT NULL AND dropoff_datetime IS NOT NULL AND isfinite(trip_time_in_secs)
)
SELECT a.seq, a.dropoff_datetime, a.start_cell_x, a.start_cell_y, arg_min(b.seq, b.nth) AS successor
FROM kept a
LEFT JOIN kept b
    ON b.medallion = a.medallion AND b.nth > a.nth AND b.trip_time_in_secs > a.trip_time_in_secs
GROUP BY ALL

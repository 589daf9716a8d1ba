WITH kept AS $coarse_trips
SELECT a.seq, a.start_cell_x, a.start_cell_y, a.ending_cell_x, a.ending_cell_y, count(*) AS n_trips
FROM kept a
JOIN kept b ON b.route = a.route
    AND b.dropoff_datetime > a.dropoff_datetime - INTERVAL 30 MINUTE
    AND (b.dropoff_datetime, b.seq) <= (a.dropoff_datetime, a.seq)
GROUP BY ALL

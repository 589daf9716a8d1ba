WITH kept AS $coarse_trips,
updates AS (
    SELECT a.seq, a.route, a.start_cell_x, a.start_cell_y, a.ending_cell_x, a.ending_cell_y,
        count(*) AS n_trips
    FROM kept a
    JOIN kept b ON b.route = a.route AND b.seq <= a.seq
        AND b.dropoff_datetime > a.dropoff_datetime - INTERVAL 30 MINUTE
        AND b.dropoff_datetime <= a.dropoff_datetime
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_trips DESC, route, seq)::INT AS rank, * EXCLUDE (route)
FROM updates
QUALIFY rank <= 10

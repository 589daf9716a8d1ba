WITH kept AS (
    SELECT * FROM $coarse_trips WHERE medallion IS NOT NULL AND isfinite(trip_time_in_secs)
),
links AS (
    SELECT a.seq, a.start_cell_x, a.start_cell_y, min(b.seq) AS successor
    FROM kept a
    JOIN kept b ON b.medallion = a.medallion AND b.seq > a.seq
        AND b.trip_time_in_secs > a.trip_time_in_secs
    GROUP BY ALL
)
SELECT a.seq AS first_seq, c.successor AS last_seq, a.start_cell_x, a.start_cell_y
FROM links a JOIN links b ON b.seq = a.successor JOIN links c ON c.seq = b.successor

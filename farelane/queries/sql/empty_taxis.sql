WITH events AS $empty_events
SELECT a.seq, a.cell_x, a.cell_y, count(*) AS empty_taxis
FROM events a
JOIN events b ON b.cell_x = a.cell_x AND b.cell_y = a.cell_y
    AND b.dropoff_datetime > a.dropoff_datetime - INTERVAL 30 MINUTE
    AND (b.dropoff_datetime, b.seq) <= (a.dropoff_datetime, a.seq)
GROUP BY ALL

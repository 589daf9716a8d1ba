WITH kept AS $fine_timed_trips
SELECT a.seq, a.x1 AS cell_x, a.y1 AS cell_y,
    count(*) FILTER (b.pickup_datetime < a.dropoff_datetime) AS n_before,
    count(*) FILTER (b.pickup_datetime >= a.dropoff_datetime) AS n_after,
    min(epoch_ms(b.pickup_datetime) - epoch_ms(a.dropoff_datetime))
        FILTER (b.pickup_datetime >= a.dropoff_datetime) AS wait_ms
FROM kept a
LEFT JOIN kept b ON b.x0 = a.x1 AND b.y0 = a.y1 AND b.medallion != a.medallion
    AND b.pickup_datetime > a.dropoff_datetime - INTERVAL 15 MINUTE
    AND b.pickup_datetime < a.dropoff_datetime + INTERVAL 15 MINUTE
GROUP BY ALL

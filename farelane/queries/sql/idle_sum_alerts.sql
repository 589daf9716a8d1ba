WITH kept AS $timed_trips,
gaps AS (
    SELECT b.dropoff_datetime, epoch_ms(b.pickup_datetime) - epoch_ms(a.dropoff_datetime) AS gap
    FROM kept a
    JOIN kept b ON b.medallion = a.medallion
        AND b.dropoff_datetime >= a.dropoff_datetime
        AND b.dropoff_datetime < a.dropoff_datetime + INTERVAL 1 HOUR
        AND (b.dropoff_datetime > a.dropoff_datetime OR b.seq > a.seq)
)
SELECT * FROM $hourly_gap_alerts

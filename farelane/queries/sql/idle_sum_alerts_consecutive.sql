WITH gaps AS (
    SELECT dropoff_datetime,
        epoch_ms(pickup_datetime) - epoch_ms(lag(dropoff_datetime) OVER taxi) AS gap
    FROM $timed_trips
    WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
    QUALIFY dropoff_datetime < lag(dropoff_datetime) OVER taxi + INTERVAL 1 HOUR
)
SELECT * FROM $hourly_gap_alerts

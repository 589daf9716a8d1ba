SELECT seq, dropoff_datetime,
    epoch_ms(pickup_datetime) - epoch_ms(lag(dropoff_datetime) OVER taxi) AS gap
FROM $timed_trips
WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
QUALIFY gap BETWEEN 0 AND 3600000

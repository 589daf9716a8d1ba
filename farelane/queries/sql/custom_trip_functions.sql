WITH paired AS (
    SELECT dropoff_datetime, fare_amount, tip_amount,
        epoch(pickup_datetime - lag(dropoff_datetime) OVER taxi) AS wait
    FROM $timed_trips
    WHERE fare_amount BETWEEN 0.01 AND 1e6 AND tip_amount BETWEEN 0 AND 1e6
    WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
)
SELECT * FROM $tips_by_wait

WITH gaps AS (
    SELECT seq, epoch_ms(pickup_datetime) - epoch_ms(lag(dropoff_datetime) OVER taxi) AS gap
    FROM $timed_trips
    WINDOW taxi AS (PARTITION BY medallion ORDER BY seq)
    QUALIFY gap BETWEEN 0 AND 3600000
)
SELECT seq, sum(gap) OVER fleet / count(*) OVER fleet AS mean_idle_time
FROM gaps
WINDOW fleet AS (ORDER BY seq)
QUALIFY mean_idle_time > 900000

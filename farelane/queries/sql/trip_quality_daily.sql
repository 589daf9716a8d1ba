WITH incomplete AS (
    SELECT seq FROM trips EXCEPT SELECT seq FROM trips WHERE COLUMNS(*) IS NOT NULL
),
originals AS (SELECT min(seq) AS first_seq, * EXCLUDE (seq) FROM trips GROUP BY ALL)
SELECT dropoff_datetime::DATE AS day,
    count(*) AS n_trips,
    count(*) FILTER (seq IN (SELECT seq FROM incomplete)) AS n_incomplete,
    count(*) FILTER (seq NOT IN (SELECT seq FROM $coarse_trips)) AS n_off_grid,
    count(*) FILTER (
        pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND isfinite(trip_time_in_secs)
        AND (trip_time_in_secs <= 0
            OR trip_time_in_secs != (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)
    ) AS n_bad_duration,
    count(*) FILTER (fare_amount < 0) AS n_refunds,
    count(*) FILTER (seq NOT IN (SELECT first_seq FROM originals)) AS n_resent
FROM trips
GROUP BY day

WITH gaps AS (
    SELECT *, epoch_ms(pickup_datetime) - epoch_ms(lag(dropoff_datetime) OVER taxi) AS gap
    FROM $timed_trips
    WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
),
numbered AS (
    SELECT *, coalesce(gap > 3600000, true) AS begins,
        sum(coalesce(gap > 3600000, true)::INT)
            OVER (PARTITION BY medallion ORDER BY dropoff_datetime, seq) AS shift
    FROM gaps
)
SELECT max(seq) FILTER (begins) AS first_seq, medallion,
    min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end, count(*) AS n_trips,
    coalesce(sum(gap) FILTER (NOT begins AND gap > 0), 0)::BIGINT AS idle_ms,
    sum(coalesce(fare_cents, 0) + coalesce(tip_cents, 0)) / 100e0 AS takings
FROM numbered
GROUP BY medallion, shift

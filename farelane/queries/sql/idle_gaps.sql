SELECT seq AS first_seq, lead(seq) OVER taxi AS next_seq, medallion,
    epoch_ms(lead(pickup_datetime) OVER taxi) - epoch_ms(dropoff_datetime) AS idle_ms
FROM $timed_trips
WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
QUALIFY next_seq IS NOT NULL

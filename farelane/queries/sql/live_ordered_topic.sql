WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY received_at, msg_partition, msg_offset) AS seq
    FROM $message_trips
),
paired AS (
    SELECT *, lag(seq) OVER taxi AS previous_seq,
        epoch_ms(pickup_datetime) - epoch_ms(lag(dropoff_datetime) OVER taxi) AS gap
    FROM numbered
    WINDOW taxi AS (PARTITION BY medallion ORDER BY seq)
)
SELECT msg_partition, msg_offset, seq, previous_seq,
    sum(wait) OVER so_far / count(wait) OVER so_far AS mean_idle_time
FROM (SELECT *, CASE WHEN gap BETWEEN 0 AND 3600000 THEN gap END AS wait FROM paired)
WINDOW so_far AS (ORDER BY seq)

WITH kept AS (SELECT *, row_number() OVER (ORDER BY dropoff_datetime, seq) AS nth FROM $timed_trips)
SELECT a.seq AS first_seq, a.medallion, count(*) AS n_pairs, arg_max(b.seq, b.nth) AS last_seq,
    sum(epoch_ms(b.pickup_datetime) - epoch_ms(a.dropoff_datetime))::BIGINT AS idle_ms
FROM kept a
JOIN kept b ON b.medallion = a.medallion AND b.nth > a.nth
    AND b.dropoff_datetime < a.dropoff_datetime + INTERVAL 1 HOUR
GROUP BY ALL

-- Reads `gaps`, with a `gap` in milliseconds timed at each `dropoff_datetime`.
SELECT minute - to_minutes(back) AS window_start,
    sum(gap)::DECIMAL(38, 0) AS idle_ms,
    'ALERT TIME IDLE BIGGER THAN 10 MINUTES: ' || sum(gap) // 60000 AS message
FROM (
    SELECT date_trunc('minute', dropoff_datetime) AS minute, sum(gap) AS gap,
        unnest(range(60)) AS back
    FROM gaps GROUP BY minute
)
GROUP BY window_start
HAVING sum(gap) >= 600000

WITH kept AS (
    SELECT x1, y1, dropoff_datetime,
        lead(pickup_datetime) OVER taxi AS next_pickup,
        lead(dropoff_datetime) OVER taxi AS next_dropoff
    FROM $fine_timed_trips
    WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
),
snapshots AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, dropoff_datetime)
        + to_minutes(unnest([0, 15, 30, 45])) AS snapshot_at
    FROM kept
)
SELECT snapshot_at, x1 AS cell_x, y1 AS cell_y, count(*) AS empty_taxis
FROM snapshots
WHERE dropoff_datetime <= snapshot_at AND dropoff_datetime > snapshot_at - INTERVAL 30 MINUTE
    AND (next_dropoff IS NULL OR (next_dropoff > snapshot_at AND next_pickup > snapshot_at))
GROUP BY ALL

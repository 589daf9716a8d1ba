WITH kept AS (
    SELECT * FROM $coarse_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
),
ends (moment, cell_x, cell_y, change) AS (
    SELECT pickup_datetime, start_cell_x, start_cell_y, -1 FROM kept
    UNION ALL
    SELECT dropoff_datetime, ending_cell_x, ending_cell_y, 1 FROM kept
)
SELECT *,
    sum(n_dropoffs - n_pickups) OVER (PARTITION BY cell_x, cell_y ORDER BY window_start)::BIGINT
        AS balance
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, moment) AS window_start, cell_x, cell_y,
        count(*) FILTER (change = -1) AS n_pickups, count(*) FILTER (change = 1) AS n_dropoffs
    FROM ends GROUP BY ALL
)

WITH moves AS (
    SELECT lag(ending_cell_x) OVER taxi AS from_x, lag(ending_cell_y) OVER taxi AS from_y,
        start_cell_x AS to_x, start_cell_y AS to_y,
        epoch_ms(pickup_datetime) - epoch_ms(lag(dropoff_datetime) OVER taxi) AS gap
    FROM $coarse_trips
    WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
    QUALIFY gap BETWEEN 0 AND 3600000
)
SELECT from_x, from_y, to_x, to_y, count(*) AS n_moves, sum(gap) / count(*) AS mean_idle_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY from_x, from_y) AS share
FROM moves
GROUP BY from_x, from_y, to_x, to_y

WITH kept AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) AS window_start,
        max(dropoff_datetime) OVER (ORDER BY seq) AS clock
    FROM $coarse_trips WHERE dropoff_datetime IS NOT NULL
),
ranked AS (
    SELECT window_start, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
        count(*) FILTER (clock < window_start + INTERVAL 30 MINUTE) AS published_trips,
        count(*) AS corrected_trips,
        row_number() OVER (PARTITION BY window_start ORDER BY published_trips DESC, route) AS was,
        row_number() OVER (PARTITION BY window_start ORDER BY corrected_trips DESC, route) AS now
    FROM kept
    GROUP BY window_start, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y, route
)
SELECT window_start, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
    CASE WHEN was <= 10 AND published_trips > 0 THEN was::INT END AS published_rank,
    published_trips,
    CASE WHEN now <= 10 THEN now::INT END AS corrected_rank,
    corrected_trips
FROM ranked
WHERE published_rank IS NOT NULL OR corrected_rank IS NOT NULL

WITH profits AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) AS window_start,
        x0 AS cell_x, y0 AS cell_y, sum(short_takings) AS earned, count(*) AS n
    FROM $fine_timed_trips WHERE short_takings IS NOT NULL GROUP BY ALL
),
empties AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) AS window_start,
        cell_x, cell_y, count(*) AS empty_taxis
    FROM $empty_events GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY earned / (n * empty_taxis) DESC, cell_x, cell_y
    )::INT AS rank,
    cell_x, cell_y, earned / (100e0 * n) AS profit, empty_taxis,
    earned / (100e0 * n * empty_taxis) AS profitability
FROM profits JOIN empties USING (window_start, cell_x, cell_y)
QUALIFY rank <= 10

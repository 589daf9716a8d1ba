WITH medians AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, dropoff_datetime) + INTERVAL 15 MINUTE AS snapshot_at,
        x0 AS cell_x, y0 AS cell_y, median(short_takings::DOUBLE) AS cents
    FROM $fine_trips WHERE short_takings IS NOT NULL GROUP BY ALL
)
SELECT snapshot_at,
    row_number() OVER (
        PARTITION BY snapshot_at ORDER BY cents / empty_taxis DESC, cell_x, cell_y
    )::INT AS rank,
    cell_x, cell_y, cents / 100 AS median_takings, empty_taxis,
    cents / (100 * empty_taxis) AS profitability
FROM medians JOIN $empty_taxi_snapshots USING (snapshot_at, cell_x, cell_y)
QUALIFY rank <= 10

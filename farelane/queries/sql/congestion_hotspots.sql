WITH links AS $successors,
cells AS (
    SELECT hour(a.dropoff_datetime)::INT AS hour_of_day, a.start_cell_x, a.start_cell_y,
        count(*) AS n_trips, count(c.successor) AS n_chains
    FROM links a LEFT JOIN links b ON b.seq = a.successor LEFT JOIN links c ON c.seq = b.successor
    GROUP BY ALL
)
SELECT hour_of_day,
    row_number() OVER (
        PARTITION BY hour_of_day ORDER BY n_chains DESC, start_cell_x, start_cell_y
    )::INT AS rank,
    start_cell_x, start_cell_y, n_trips, n_chains, n_chains / n_trips AS chain_share
FROM cells
WHERE n_chains >= 1
QUALIFY rank <= 10

SELECT seq, x0 AS cell_x, y0 AS cell_y,
    sum(short_takings) OVER cell / (100e0 * count(*) OVER cell) AS profit
FROM $fine_trips
WHERE dropoff_datetime IS NOT NULL AND short_takings IS NOT NULL
WINDOW cell AS (PARTITION BY x0, y0 ORDER BY dropoff_datetime, seq)

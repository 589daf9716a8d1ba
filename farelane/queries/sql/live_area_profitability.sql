WITH kept AS $fine_timed_trips,
profits AS (
    SELECT seq, dropoff_datetime, x0 AS cell_x, y0 AS cell_y,
        sum(short_takings) OVER cell / (100e0 * count(*) OVER cell) AS profit
    FROM kept
    WHERE short_takings IS NOT NULL
    WINDOW cell AS (PARTITION BY x0, y0 ORDER BY seq)
),
events AS (
    SELECT seq, dropoff_datetime, lag(x1) OVER taxi AS cell_x, lag(y1) OVER taxi AS cell_y
    FROM kept
    WINDOW taxi AS (PARTITION BY medallion ORDER BY seq)
    QUALIFY pickup_datetime > lag(dropoff_datetime) OVER taxi + INTERVAL 900 SECOND
),
empties AS (
    SELECT a.*, count(*) AS empty_taxis
    FROM events a
    JOIN events b ON b.cell_x = a.cell_x AND b.cell_y = a.cell_y AND b.seq <= a.seq
        AND b.dropoff_datetime > a.dropoff_datetime - INTERVAL 30 MINUTE
        AND b.dropoff_datetime <= a.dropoff_datetime
    GROUP BY ALL
)
SELECT p.seq AS profit_seq, e.seq AS empty_seq, cell_x, cell_y,
    profit / empty_taxis AS profitability
FROM profits p JOIN empties e USING (cell_x, cell_y)
WHERE abs(epoch_us(p.dropoff_datetime) - epoch_us(e.dropoff_datetime)) < 900000000

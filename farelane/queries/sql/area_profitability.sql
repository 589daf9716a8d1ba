WITH profits AS (
    SELECT seq, dropoff_datetime, x0 AS cell_x, y0 AS cell_y,
        sum(short_takings) OVER cell / (100e0 * count(*) OVER cell) AS profit
    FROM $fine_timed_trips
    WHERE short_takings IS NOT NULL
    WINDOW cell AS (PARTITION BY x0, y0 ORDER BY dropoff_datetime, seq)
),
empties AS (SELECT counted.*, dropoff_datetime FROM $empty_taxis counted JOIN trips USING (seq))
SELECT p.seq AS profit_seq, e.seq AS empty_seq, cell_x, cell_y,
    profit / empty_taxis AS profitability
FROM profits p JOIN empties e USING (cell_x, cell_y)
WHERE abs(epoch_us(p.dropoff_datetime) - epoch_us(e.dropoff_datetime)) < 900000000

SELECT * REPLACE (x0::INT AS x0, y0::INT AS y0, x1::INT AS x1, y1::INT AS y1),
    CASE WHEN isfinite(trip_time_in_secs) AND trip_time_in_secs <= 900
        THEN fare_cents + tip_cents END AS short_takings
FROM $fine_indexes
WHERE x0 BETWEEN 1 AND 600 AND y0 BETWEEN 1 AND 600
    AND x1 BETWEEN 1 AND 600 AND y1 BETWEEN 1 AND 600

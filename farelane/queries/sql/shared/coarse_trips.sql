SELECT *,
    x0::INT AS start_cell_x, y0::INT AS start_cell_y,
    x1::INT AS ending_cell_x, y1::INT AS ending_cell_y,
    [x0, y0, x1, y1] AS route
FROM $coarse_indexes
WHERE x0 BETWEEN 1 AND 300 AND y0 BETWEEN 1 AND 300
    AND x1 BETWEEN 1 AND 300 AND y1 BETWEEN 1 AND 300

SELECT seq, start_cell_x, start_cell_y,
    max(tip_amount) OVER (PARTITION BY x0, y0 ORDER BY seq) AS max_tip
FROM $coarse_trips
WHERE isfinite(tip_amount)

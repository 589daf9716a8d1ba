SELECT seq, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
    sum(tip_cents) OVER (PARTITION BY route ORDER BY dropoff_datetime, seq) / 100e0 AS tips
FROM $coarse_trips
WHERE dropoff_datetime IS NOT NULL AND isfinite(tip_amount)

SELECT *, row_number() OVER (ORDER BY tips DESC, medallion, window_start) = 1 AS is_best
FROM $daily_tips

SELECT seq, dropoff_datetime, lag(x1) OVER taxi AS cell_x, lag(y1) OVER taxi AS cell_y
FROM $fine_timed_trips
WINDOW taxi AS (PARTITION BY medallion ORDER BY dropoff_datetime, seq)
QUALIFY pickup_datetime > lag(dropoff_datetime) OVER taxi + INTERVAL 900 SECOND

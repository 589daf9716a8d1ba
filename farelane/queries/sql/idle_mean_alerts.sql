SELECT seq, sum(gap) OVER fleet / count(*) OVER fleet AS mean_idle_time
FROM $waits
WINDOW fleet AS (ORDER BY dropoff_datetime, seq)
QUALIFY mean_idle_time > 900000

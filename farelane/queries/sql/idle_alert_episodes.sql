WITH alerts AS (
    SELECT date_trunc('minute', dropoff_datetime) - to_minutes(back) AS window_start,
        sum(gap) / count(*) AS mean
    FROM (SELECT *, unnest(range(60)) AS back FROM $waits)
    GROUP BY window_start
    HAVING mean > 900000
),
marked AS (
    SELECT *, lag(window_start) OVER (ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 1 MINUTE AS begins
    FROM alerts
)
SELECT min(window_start) AS first_window_start, max(window_start) AS last_window_start,
    count(*) AS n_windows, max(mean) AS peak_mean_idle_ms
FROM (SELECT *, sum(begins::INT) OVER (ORDER BY window_start) AS episode FROM marked)
GROUP BY episode

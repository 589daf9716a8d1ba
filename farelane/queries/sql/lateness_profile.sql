WITH arrivals AS (
    SELECT epoch_ms(max(dropoff_datetime) OVER (ORDER BY seq)) - epoch_ms(dropoff_datetime) AS late
    FROM trips WHERE dropoff_datetime IS NOT NULL
),
counted AS (
    SELECT limit_ms,
        (SELECT count(*) FROM arrivals WHERE late > limit_ms) AS n_late,
        (SELECT count(*) FROM arrivals) AS n_trips
    FROM (SELECT 60000::BIGINT * unnest([0, 1, 15, 60, 360, 1440, 4320]) AS limit_ms)
)
SELECT *, n_late / nullif(n_trips, 0) AS late_share FROM counted

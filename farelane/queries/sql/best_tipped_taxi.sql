SELECT * FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, dropoff_datetime) AS window_start, medallion,
        sum(tip_cents) / 100e0 AS tips
    FROM $priced_trips
    WHERE medallion IS NOT NULL AND dropoff_datetime IS NOT NULL AND isfinite(tip_amount)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY tips DESC, medallion) = 1

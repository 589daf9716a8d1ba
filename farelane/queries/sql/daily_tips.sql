SELECT dropoff_datetime::DATE::TIMESTAMP AS window_start, medallion, sum(tip_cents) / 100e0 AS tips
FROM $priced_trips
WHERE medallion IS NOT NULL AND dropoff_datetime IS NOT NULL AND isfinite(tip_amount)
GROUP BY ALL

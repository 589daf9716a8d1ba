SELECT medallion, dropoff_datetime, fare_amount, tip_amount,
    CASE
        WHEN isfinite(fare_amount) AND abs(fare_amount) >= 1e26
            OR isfinite(tip_amount) AND abs(tip_amount) >= 1e26 THEN 'too_large'
        WHEN fare_amount IS NULL OR tip_amount IS NULL THEN 'missing'
        WHEN NOT isfinite(fare_amount) OR NOT isfinite(tip_amount) THEN 'not_finite'
    END AS reason
FROM trips
WHERE reason IS NOT NULL

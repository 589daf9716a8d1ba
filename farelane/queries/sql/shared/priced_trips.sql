-- Cents are null where the amount is null or not finite.
SELECT *,
    (try_cast(fare_amount::VARCHAR AS DECIMAL(30, 2)) * 100)::HUGEINT AS fare_cents,
    (try_cast(tip_amount::VARCHAR AS DECIMAL(30, 2)) * 100)::HUGEINT AS tip_cents
FROM trips

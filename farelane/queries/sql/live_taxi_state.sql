SELECT medallion, seq AS last_seq, dropoff_datetime AS last_dropoff,
    dropoff_longitude AS last_longitude, dropoff_latitude AS last_latitude,
    count(*) OVER taxi AS n_trips, coalesce(sum(tip_cents) OVER taxi, 0) / 100e0 AS tips
FROM $priced_trips
WHERE medallion IS NOT NULL AND dropoff_datetime IS NOT NULL
WINDOW taxi AS (PARTITION BY medallion)
QUALIFY row_number() OVER (taxi ORDER BY dropoff_datetime DESC, seq DESC) = 1

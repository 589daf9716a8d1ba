WITH trips AS $load_trip_archive
SELECT dropoff_datetime::DATE AS day, medallion, count(*) AS n_trips,
    sum(fare_cents) / 100e0 AS fares, sum(tip_cents) / 100e0 AS tips
FROM $priced_trips
GROUP BY ALL

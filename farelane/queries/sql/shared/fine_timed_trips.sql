SELECT * FROM $fine_trips
WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL

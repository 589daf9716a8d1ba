SELECT * EXCLUDE (line, f, n_fields, bad_field),
    f[1] AS medallion, f[2] AS hack_license,
    try_cast(f[3] AS TIMESTAMP) AS pickup_datetime, try_cast(f[4] AS TIMESTAMP) AS dropoff_datetime,
    try_cast(f[5] AS DOUBLE) AS trip_time_in_secs, try_cast(f[6] AS DOUBLE) AS trip_distance,
    try_cast(f[7] AS DOUBLE) AS pickup_longitude, try_cast(f[8] AS DOUBLE) AS pickup_latitude,
    try_cast(f[9] AS DOUBLE) AS dropoff_longitude, try_cast(f[10] AS DOUBLE) AS dropoff_latitude,
    f[11] AS payment_type,
    try_cast(f[12] AS DOUBLE) AS fare_amount, try_cast(f[13] AS DOUBLE) AS surcharge,
    try_cast(f[14] AS DOUBLE) AS mta_tax, try_cast(f[15] AS DOUBLE) AS tip_amount,
    try_cast(f[16] AS DOUBLE) AS tolls_amount, try_cast(f[17] AS DOUBLE) AS total_amount
FROM $checked_lines
WHERE n_fields = 17 AND bad_field IS NULL

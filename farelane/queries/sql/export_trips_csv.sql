WITH written AS (
    SELECT *,
        [trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
            fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount] AS numbers,
        list_transform(numbers, lambda x: try_cast(x::VARCHAR AS DECIMAL(38, 6))::VARCHAR) AS texts
    FROM trips
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT seq, concat_ws(',',
    medallion, hack_license,
    strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
    try_cast(trip_time_in_secs::VARCHAR AS DECIMAL(38, 0)),
    array_to_string(texts[1:5], ','), payment_type, array_to_string(texts[6:11], ',')
) AS csv_line
FROM written
WHERE isfinite(trip_time_in_secs) AND list_bool_and(list_transform(numbers, lambda x: isfinite(x)))
    AND NOT regexp_matches(medallion || hack_license || payment_type, '[,\r\n]')

SELECT *,
    trunc((pickup_longitude + 74.913585e0) / 0.005986e0 + 1) AS x0,
    trunc((41.474937e0 - pickup_latitude) / 0.004491556e0 + 1) AS y0,
    trunc((dropoff_longitude + 74.913585e0) / 0.005986e0 + 1) AS x1,
    trunc((41.474937e0 - dropoff_latitude) / 0.004491556e0 + 1) AS y1
FROM $priced_trips

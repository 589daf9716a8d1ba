SELECT *,
    try_cast(x0 AS BIGINT) || '_' || try_cast(y0 AS BIGINT) || '_'
        || try_cast(x1 AS BIGINT) || '_' || try_cast(y1 AS BIGINT) AS route_key,
    x0 >= 1 AND y0 >= 1 AND x1 <= 300 AND y1 <= 300 AS in_bounds
FROM $coarse_indexes
WHERE route_key IS NOT NULL

SELECT *, row_number() OVER (ORDER BY max_tip DESC, route_key) AS rank
FROM (
    SELECT route_key, max(CASE WHEN in_bounds THEN tip_amount ELSE 0 END) AS max_tip
    FROM $keyed_trips WHERE isfinite(tip_amount) GROUP BY route_key
)

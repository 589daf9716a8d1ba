-- Reads `paired`, with each trip's `wait` in seconds.
SELECT * FROM (
    SELECT dropoff_datetime::DATE::TIMESTAMP AS window_start,
        CASE WHEN wait < 0 THEN 'overlapping' WHEN wait < 300 THEN 'under 5 min'
            WHEN wait < 900 THEN 'under 15 min' WHEN wait < 3600 THEN 'under an hour'
            ELSE 'after a break' END AS key,
        count(*) AS n_trips,
        sum(round_even(fare_amount * 100, 0))::BIGINT AS fare_cents,
        sum(round_even(tip_amount * 100, 0))::BIGINT AS tip_cents
    FROM paired WHERE wait IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY tip_cents / fare_cents DESC, key) <= 3

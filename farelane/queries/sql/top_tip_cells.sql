WITH kept AS (
    SELECT * FROM $coarse_trips WHERE dropoff_datetime IS NOT NULL AND isfinite(tip_amount)
),
records AS (
    SELECT day, start_cell_x, start_cell_y, tip_amount AS max_tip, seq AS record_seq
    FROM (SELECT DISTINCT dropoff_datetime::DATE AS day FROM kept)
    JOIN kept ON dropoff_datetime::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, x0, y0 ORDER BY tip_amount DESC, dropoff_datetime, seq
    ) = 1
)
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY max_tip DESC, start_cell_x, start_cell_y)::INT
        AS rank,
    start_cell_x, start_cell_y, max_tip, record_seq
FROM records
QUALIFY rank <= 10

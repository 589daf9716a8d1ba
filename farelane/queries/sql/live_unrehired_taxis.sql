WITH kept AS (
    SELECT *, dropoff_datetime + INTERVAL 15 MINUTE AS deadline,
        max(dropoff_datetime) OVER (ORDER BY seq) AS clock
    FROM $fine_trips WHERE medallion IS NOT NULL AND dropoff_datetime IS NOT NULL
)
SELECT seq, medallion, x1 AS cell_x, y1 AS cell_y, deadline
FROM kept a
ANTI JOIN kept b ON b.medallion = a.medallion AND b.x0 = a.x1 AND b.y0 = a.y1 AND b.seq > a.seq
    AND b.dropoff_datetime < a.deadline AND b.clock <= a.deadline
WHERE deadline < (SELECT max(clock) FROM kept)

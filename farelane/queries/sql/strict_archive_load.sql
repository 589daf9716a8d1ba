WITH texts AS (SELECT line_id, file_name, raw_line AS line FROM trip_lines),
judged AS (
    SELECT *, line != '' AND (
        n_fields != 17 OR bad_field IS NOT NULL OR f[5] LIKE '%.%' OR try_cast(f[5] AS INT) IS NULL
    ) AS bad
    FROM $checked_lines
)
SELECT file_name, count(*) FILTER (line != '') AS n_lines, count(*) FILTER (bad) AS n_bad,
    min(line_id) FILTER (bad) AS first_bad_line_id, n_bad = 0 AS accepted,
    CASE WHEN accepted THEN n_lines ELSE 0 END AS n_loaded
FROM judged
GROUP BY file_name

WITH matches AS (
    SELECT line_id, file_name, raw_line != '' AS counts,
        count(msg_offset) AS n, max(received_at) AS received_at
    FROM trip_lines
    LEFT JOIN (SELECT DISTINCT * FROM trip_messages) ON payload = encode(raw_line)
    GROUP BY ALL
)
SELECT file_name,
    count(*) FILTER (counts) AS n_lines,
    count(*) FILTER (counts AND n = 0) AS n_missing,
    count(*) FILTER (counts AND n = 1) AS n_once,
    count(*) FILTER (counts AND n > 1) AS n_repeated,
    max(received_at) FILTER (counts) AS last_received_at
FROM matches
GROUP BY file_name

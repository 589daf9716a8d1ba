WITH texts AS (SELECT line_id, raw_line AS line FROM trip_lines),
versions AS (
    SELECT *, 'archive' AS origin FROM $parsed_lines
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM $message_trips
)
SELECT * EXCLUDE (line_id, msg_partition, msg_offset, received_at)
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY medallion, hack_license, pickup_datetime, dropoff_datetime
    ORDER BY origin = 'feed' DESC, received_at DESC, msg_partition DESC, msg_offset DESC,
        line_id DESC
) = 1

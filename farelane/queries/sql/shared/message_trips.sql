WITH texts AS (
    SELECT DISTINCT msg_partition, msg_offset, received_at, try(decode(payload)) AS line
    FROM trip_messages
)
SELECT * FROM $parsed_lines

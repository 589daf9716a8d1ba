WITH messages AS (
    SELECT msg_partition, msg_offset, received_at, count(*) AS n_rows,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
            AS skipped
    FROM trip_messages
    GROUP BY msg_partition, msg_offset, received_at
)
SELECT msg_partition, date_trunc('hour', received_at) AS hour_start,
    count(*) AS n_messages,
    sum(n_rows - 1)::BIGINT AS n_reread,
    count(*) FILTER (dropoff_datetime IS NULL) AS n_invalid,
    coalesce(sum(skipped), 0)::BIGINT AS n_skipped_offsets,
    max(epoch_ms(received_at) - epoch_ms(dropoff_datetime)) AS max_lag_ms
FROM messages LEFT JOIN $message_trips USING (msg_partition, msg_offset, received_at)
GROUP BY ALL

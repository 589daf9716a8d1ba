WITH trips AS (
    SELECT *, row_number() OVER (ORDER BY msg_partition, msg_offset) AS seq FROM $message_trips
)
SELECT * REPLACE (idle_ms::BIGINT AS idle_ms) FROM $idle_sum_alerts

WITH trips AS $message_trips
SELECT msg_partition, msg_offset, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
    sum(tip_cents) OVER (PARTITION BY route ORDER BY received_at, msg_partition, msg_offset) / 100e0
        AS tips
FROM $coarse_trips

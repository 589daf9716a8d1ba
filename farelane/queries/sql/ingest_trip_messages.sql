SELECT * EXCLUDE (received_at) FROM $message_trips

WITH trips AS $message_trips
SELECT * FROM $best_tipped_taxi

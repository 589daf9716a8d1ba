WITH texts AS (SELECT unnest(regexp_split_to_array(raw_line, '[\r\n]')) AS line FROM trip_lines)
SELECT * FROM $parsed_lines

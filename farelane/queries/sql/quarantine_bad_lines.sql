WITH texts AS (SELECT *, raw_line AS line FROM trip_lines WHERE raw_line != '')
SELECT line_id, file_name,
    CASE WHEN n_fields != 17 THEN 'field_count' WHEN bad_field IN (3, 4) THEN 'bad_time'
        ELSE 'bad_number' END AS reason,
    n_fields, bad_field, raw_line
FROM $checked_lines
WHERE n_fields != 17 OR bad_field IS NOT NULL

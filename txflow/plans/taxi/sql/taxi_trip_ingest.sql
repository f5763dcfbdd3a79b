SELECT * EXCLUDE (file_name, line_no, line_text, landed_at, fault, reason)
FROM trip_records
WHERE reason IS NULL

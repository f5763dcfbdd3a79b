SELECT file_name, line_no, line_text, reason,
    CASE WHEN reason NOT IN ('header', 'field_count') THEN fault END AS bad_field
FROM trip_records
WHERE reason IS NOT NULL

SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS place,
    line_no, line_text
FROM taxi_lines
QUALIFY place <= 5

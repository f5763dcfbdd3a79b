SELECT file_name, line_no, line_text, reason
FROM retail_records
WHERE reason <> 'header'

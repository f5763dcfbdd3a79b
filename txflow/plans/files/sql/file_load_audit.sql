SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'header') AS headers, count(*) FILTER (reason <> 'header') AS rejected,
    min(line_no) FILTER (reason <> 'header') AS first_rejected_line
FROM (
    SELECT 'retail' AS feed, file_name, line_no, reason FROM retail_records
    UNION ALL
    SELECT 'taxi', file_name, line_no, reason FROM trip_records
)
GROUP BY feed, file_name

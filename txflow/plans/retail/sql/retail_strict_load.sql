SELECT file_name, fields[1] AS customer_id, fields[2] AS trans_date, any_amount AS tran_amount
FROM retail_records
WHERE line_no <> 1
QUALIFY bool_and(any_amount IS NOT NULL) OVER (PARTITION BY file_name)

SELECT file_name, trimmed[1] AS customer_id, day AS trans_date, any_amount AS tran_amount
FROM retail_records
WHERE reason IS NULL

SELECT customer_id, trans_date, tran_amount
FROM retail_transactions
WHERE tran_amount > 100 AND NOT isnan(tran_amount)

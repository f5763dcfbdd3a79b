SELECT count(*) AS purchases, coalesce(sum(tran_amount), 0) AS total_amount
FROM retail_transactions
WHERE tran_amount > 100 AND isfinite(tran_amount)

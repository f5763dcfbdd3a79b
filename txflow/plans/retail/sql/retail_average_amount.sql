SELECT count(*) FILTER (isfinite(tran_amount)) AS purchases, count(*) - purchases AS skipped,
    avg(tran_amount) FILTER (isfinite(tran_amount)) AS avg_amount
FROM retail_transactions

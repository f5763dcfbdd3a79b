-- The stored purchases with a finite amount, and their day if the date text names a real one.
SELECT
    *,
    CASE WHEN regexp_full_match(trans_date, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(trans_date[1:7] || '20' || trans_date[8:9], '%d-%b-%Y')::DATE END AS day,
    date_trunc('month', day)::DATE AS month_start
FROM retail_transactions
WHERE isfinite(tran_amount)

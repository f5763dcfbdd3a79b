SELECT pieces[2] AS month_text, pieces[3] AS year_text, count(*) AS purchases,
    avg(tran_amount) AS avg_amount, count(*) FILTER (tran_amount > 100) AS high_value_purchases
FROM (SELECT *, string_split(rtrim(trans_date, '-'), '-') AS pieces FROM retail_transactions)
WHERE isfinite(tran_amount) AND len(pieces) >= 3
GROUP BY ALL

SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS purchases,
    count(*) FILTER (added) AS added_purchases, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM (
    SELECT day, tran_amount AS amount, false AS added FROM priced_purchases WHERE day IS NOT NULL
    UNION ALL
    SELECT day, any_amount, true FROM retail_records WHERE reason IS NULL
)
GROUP BY ALL

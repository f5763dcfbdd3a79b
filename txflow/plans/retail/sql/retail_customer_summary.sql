SELECT customer_id, count(*) AS purchases, sum(tran_amount) AS total_amount,
    avg(tran_amount) AS avg_amount,
    coalesce(sum(tran_amount) FILTER (tran_amount > 100), 0) AS high_value_total,
    min(day) AS first_date, max(day) AS last_date
FROM priced_purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id

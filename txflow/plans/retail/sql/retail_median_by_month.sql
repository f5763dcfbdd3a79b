SELECT month_start, count(*) AS purchases, median(tran_amount) AS median_amount
FROM priced_purchases
WHERE day IS NOT NULL
GROUP BY month_start

WITH purchases AS (
    SELECT trimmed[1] AS customer_id, any_amount AS amount, date_trunc('month', day)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY customer_id) AS first_month
    FROM retail_records WHERE reason IS NULL AND isfinite(any_amount)
), months AS (
    SELECT month_start, count(*) AS purchases, avg(amount) AS avg_amount, median(amount) AS median_amount,
        coalesce(sum(amount) FILTER (amount > 100), 0) AS high_value_total,
        count(DISTINCT customer_id) FILTER (month_start = first_month) AS new_customers
    FROM purchases GROUP BY month_start
)
SELECT this.* EXCLUDE (new_customers), previous.avg_amount AS prev_month_avg, this.new_customers
FROM months AS this
LEFT JOIN months AS previous ON previous.month_start + INTERVAL 1 MONTH = this.month_start

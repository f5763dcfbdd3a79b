WITH taken AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, month_start) AS months_since
    FROM priced_purchases WHERE customer_id IS NOT NULL AND day IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM taken GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(month_start) FROM taken)))) AS months_since
    FROM cohorts
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_customers AS retention,
    coalesce(sum(tran_amount), 0) AS total_amount
FROM calendar LEFT JOIN taken USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_customers

WITH months AS (
    SELECT month_start, avg(tran_amount) AS mean, sum(tran_amount) AS total
    FROM priced_purchases
    WHERE day IS NOT NULL
    GROUP BY month_start
)
SELECT this.month_start, this.mean AS avg_amount, last_month.mean AS prev_month_avg,
    last_year.mean AS prev_year_avg,
    sum(this.total) OVER (PARTITION BY year(this.month_start) ORDER BY this.month_start)
        AS year_to_date_total
FROM months AS this
LEFT JOIN months AS last_month ON last_month.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.month_start = this.month_start - INTERVAL 12 MONTH

WITH spending AS (
    SELECT date_trunc('month', transaction_time)::DATE AS month_start, account_number,
        count(*) AS transactions, round(sum(amount), 2) AS spend
    FROM card_ledger
    WHERE isfinite(amount) AND transaction_time IS NOT NULL AND account_number <> ''
    GROUP BY ALL
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY spend DESC, account_number)::INT AS place,
    account_number, transactions, spend
FROM spending
QUALIFY place <= 10

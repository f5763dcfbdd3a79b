SELECT card_type, count(*) AS transactions, count(DISTINCT account_number) AS accounts,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, median(amount) AS median_amount,
    count(*) FILTER (amount > 100) AS high_value_transactions
FROM card_ledger
WHERE isfinite(amount)
GROUP BY card_type

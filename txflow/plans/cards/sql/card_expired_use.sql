SELECT account_number, count(*) AS transactions, count(*) FILTER (expired) AS expired_uses,
    coalesce(sum(amount) FILTER (expired AND isfinite(amount)), 0) AS expired_amount,
    min(transaction_time) FILTER (expired) AS first_expired_use,
    max(transaction_time) FILTER (expired) AS last_expired_use
FROM (SELECT *, transaction_time > expiry AS expired FROM card_ledger)
WHERE account_number <> ''
GROUP BY account_number
HAVING expired_uses > 0

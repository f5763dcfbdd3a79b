SELECT account_number, count(*) AS transactions, sum(amount) AS total_amount,
    max(arrived_at) AS last_arrival
FROM (
    SELECT account_number, amount, arrived_at
    FROM card_records
    WHERE reason IS NULL AND isfinite(amount) AND txn_number <> '' AND account_number <> ''
    QUALIFY row_number() OVER (PARTITION BY txn_number ORDER BY arrived_at DESC, message_id DESC) = 1
)
GROUP BY account_number

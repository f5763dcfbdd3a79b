SELECT message_id, txn_number, account_number, amount, ledger_max
FROM card_records
LEFT JOIN (
    SELECT account_number, max(amount) AS ledger_max
    FROM card_ledger
    WHERE isfinite(amount)
    GROUP BY account_number
) USING (account_number)
WHERE reason IS NULL AND account_number <> '' AND isfinite(amount) AND amount > 100
    AND (ledger_max IS NULL OR amount > ledger_max)

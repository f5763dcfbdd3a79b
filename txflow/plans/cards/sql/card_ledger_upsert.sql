WITH changes AS (
    SELECT txn_number, card_type, amount, account_number,
        times[1] AS expiry, times[2] AS transaction_time, message_id AS last_message_id
    FROM card_records
    WHERE reason IS NULL AND txn_number <> ''
    QUALIFY row_number() OVER (PARTITION BY txn_number ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT *, NULL FROM card_ledger ANTI JOIN changes USING (txn_number)

SELECT message_id, txn_number, card_type, amount, account_number,
    fields[5] AS expiry, fields[6] AS transaction_time
FROM card_records
WHERE reason IS NULL

WITH changes AS (
    SELECT *, NULL::BIGINT AS message_id, NULL::TIMESTAMP AS valid_from FROM card_ledger
    UNION ALL
    SELECT txn_number, card_type, amount, account_number, times[1], times[2], message_id, arrived_at
    FROM card_records WHERE reason IS NULL AND txn_number <> ''
), versions AS (
    SELECT *, row(card_type, amount, account_number, expiry, transaction_time) AS content
    FROM changes
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY txn_number ORDER BY valid_from NULLS FIRST, message_id)
)
SELECT txn_number, (row_number() OVER in_order)::INTEGER AS version_no, card_type, amount,
    account_number, expiry, transaction_time, message_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY txn_number ORDER BY valid_from NULLS FIRST, message_id)

SELECT DISTINCT array_to_string(fields, ',') AS record_text, txn_number
FROM card_records
WHERE reason IS NULL

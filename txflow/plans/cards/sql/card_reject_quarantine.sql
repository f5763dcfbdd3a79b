SELECT message_id, msg_key, msg_value, reason
FROM card_records
WHERE reason IS NOT NULL

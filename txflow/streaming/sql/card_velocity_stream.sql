SELECT account_number, window_start, count(DISTINCT txn_number) AS transactions
FROM (
    SELECT account_number, txn_number,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM card_records
    WHERE reason IS NULL AND txn_number <> '' AND account_number <> '' AND event_time IS NOT NULL
)
GROUP BY account_number, window_start
HAVING transactions >= 3

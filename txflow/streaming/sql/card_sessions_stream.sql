WITH marked AS (
    SELECT account_number, event_time, amount,
        event_time > lag(event_time) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM card_records
    WHERE reason IS NULL AND isfinite(amount) AND account_number <> '' AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY account_number ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_number ORDER BY event_time) AS session
    FROM marked
)
SELECT account_number, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS messages, sum(amount) AS total_amount
FROM numbered
GROUP BY account_number, session

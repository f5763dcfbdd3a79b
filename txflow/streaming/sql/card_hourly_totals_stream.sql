SELECT hour_start, card_type, count(*) FILTER (NOT late) AS transactions,
    coalesce(sum(amount) FILTER (NOT late), 0) AS total_amount,
    count(*) FILTER (late) AS late_transactions
FROM (
    SELECT card_type, amount, date_trunc('hour', event_time) AS hour_start,
        arrived_at > hour_start + INTERVAL 70 MINUTE AS late
    FROM card_records
    WHERE reason IS NULL AND isfinite(amount) AND event_time IS NOT NULL
)
GROUP BY ALL

WITH judged AS (
    SELECT *, landed_at > date_trunc('hour', pickup_time) + to_minutes(60 + wait_minutes) AS late
    FROM (
        SELECT unnest([10, 60, 360, 1440, 10080]) AS wait_minutes,
            pickup_time, landed_at, total_amount
        FROM trip_records
        WHERE reason IS NULL AND isfinite(total_amount)
    )
)
SELECT wait_minutes, count(*) AS trips, count(*) FILTER (late) AS late_trips,
    late_trips / trips AS late_share, coalesce(sum(total_amount) FILTER (late), 0) AS late_revenue
FROM judged
GROUP BY wait_minutes

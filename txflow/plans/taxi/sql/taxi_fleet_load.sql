WITH pieces AS (
    SELECT hour_start, greatest(pickup_time, hour_start) AS begins,
        least(dropoff_time, hour_start + INTERVAL 1 HOUR) AS ends
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_time), dropoff_time, INTERVAL 1 HOUR)) AS hour_start
        FROM taxi_trips
        WHERE dropoff_time > pickup_time AND dropoff_time <= pickup_time + INTERVAL 24 HOUR
    )
), crowds AS (
    SELECT *, (
        SELECT count(*) FROM pieces AS other
        WHERE other.hour_start = own.hour_start AND other.begins <= own.begins AND own.begins < other.ends
    ) AS under_way
    FROM pieces AS own
)
SELECT hour_start, count(*) AS active_trips, max(under_way) AS peak_trips,
    first(begins ORDER BY under_way DESC, begins) AS peak_time,
    sum(epoch_us(ends) - epoch_us(begins)) / 60e6 AS occupied_minutes
FROM crowds
GROUP BY hour_start

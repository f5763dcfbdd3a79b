SELECT isodow(pickup_time)::INT AS iso_weekday, hour(pickup_time)::INT AS hour_of_day,
    count(*) AS trips, median(epoch(dropoff_time - pickup_time) / 60) AS median_minutes,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS avg_fare
FROM taxi_trips
WHERE dropoff_time > pickup_time
GROUP BY ALL

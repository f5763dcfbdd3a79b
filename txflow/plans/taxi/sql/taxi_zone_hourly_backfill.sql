SELECT date_trunc('hour', pickup_time) AS hour_start, pu_location_id, count(*) AS trips,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
FROM taxi_trips
WHERE pickup_time IS NOT NULL
GROUP BY ALL

SELECT pu_location_id, payment_type, count(*) AS trips, sum(total_amount) AS revenue,
    avg(fare_amount) AS avg_fare
FROM trip_records
WHERE reason IS NULL AND isfinite(fare_amount) AND isfinite(total_amount)
GROUP BY ALL

SELECT pu_location_id,
    row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id)::INT AS place,
    do_location_id, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS trip_share,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS avg_fare
FROM taxi_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
QUALIFY place <= 3

SELECT vendor_id, count(*) AS trips,
    count(*) FILTER ((dropoff_time > pickup_time) IS NOT TRUE) AS bad_times,
    count(*) FILTER ((isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE) AS bad_distances,
    count(*) FILTER (total_amount < 0) AS negative_totals,
    count(*) FILTER (isfinite(total_amount) AND abs(total_amount - charged) > 0.005) AS wrong_totals,
    count(*) - count(DISTINCT (pickup_time, dropoff_time, pu_location_id, do_location_id))
        AS repeated_trips
FROM (
    SELECT *, coalesce(list_sum(list_filter(
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge],
        lambda charge: isfinite(charge))), 0) AS charged
    FROM taxi_trips
)
GROUP BY vendor_id

WITH incoming AS (
    SELECT
        pickup_time,
        total_amount,
        row_number() OVER (
            PARTITION BY vendor_id, pickup_time, dropoff_time, pu_location_id, do_location_id
            ORDER BY file_name, line_no
        ) = 1 AND NOT EXISTS (
            SELECT 1 FROM taxi_trips AS stored
            WHERE stored.vendor_id = line.vendor_id
                AND stored.pickup_time = line.pickup_time
                AND stored.dropoff_time = line.dropoff_time
                AND stored.pu_location_id = line.pu_location_id
                AND stored.do_location_id = line.do_location_id
        ) AS is_new
    FROM trip_records AS line
    WHERE reason IS NULL
)
SELECT pickup_time::DATE AS pickup_date, count(*) FILTER (kind = 'stored') AS stored_trips,
    count(*) FILTER (kind = 'inserted') AS inserted_trips,
    count(*) FILTER (kind = 'skipped') AS skipped_lines,
    coalesce(sum(total_amount) FILTER (kind <> 'skipped' AND isfinite(total_amount)), 0) AS revenue
FROM (
    SELECT pickup_time, total_amount, 'stored' AS kind FROM taxi_trips
    UNION ALL
    SELECT pickup_time, total_amount, if(is_new, 'inserted', 'skipped') FROM incoming
)
GROUP BY ALL

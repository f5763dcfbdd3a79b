WITH sides AS (
    SELECT landing_date, passenger_count::DOUBLE AS passenger_count, trip_distance, fare_amount,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge
    FROM (SELECT *, landed_at::DATE AS landing_date FROM trip_records WHERE reason IS NULL
          UNION ALL BY NAME SELECT * FROM taxi_trips)
), counts AS (
    SELECT landing_date, field_name, value, count(*) FILTER (isfinite(value)) AS uses
    FROM sides UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (landing_date))))
    GROUP BY ALL
), steps AS (
    SELECT days.landing_date, field_name,
        sum(IF(counts.landing_date IS NULL, 0, uses)) OVER up_to AS landed,
        sum(IF(counts.landing_date IS NULL, uses, 0)) OVER up_to AS stored,
        sum(IF(counts.landing_date IS NULL, 0, uses)) OVER whole AS landed_values,
        sum(IF(counts.landing_date IS NULL, uses, 0)) OVER whole AS stored_values
    FROM (SELECT DISTINCT landing_date FROM counts WHERE landing_date IS NOT NULL) AS days
    JOIN counts ON coalesce(counts.landing_date, days.landing_date) = days.landing_date
    WINDOW whole AS (PARTITION BY days.landing_date, field_name), up_to AS (whole ORDER BY value)
)
SELECT landing_date, field_name, landed_values::BIGINT AS landed_values,
    stored_values::BIGINT AS stored_values,
    max(abs(landed / nullif(landed_values, 0) - stored / nullif(stored_values, 0))) AS distance
FROM steps
GROUP BY ALL

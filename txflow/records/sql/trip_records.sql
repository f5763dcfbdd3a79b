-- Every line of the trip files with its typed fields and the reason for rejecting it, if any.
-- Hexadecimal numbers, which DuckDB cannot read, are not covered.
WITH split AS (
    SELECT *, list_transform(string_split(rtrim(line_text, ','), ','), lambda field:
        regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
    FROM taxi_lines
), typed AS (
    SELECT
        *,
        list_transform(fields, lambda field:
            CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
                AND field NOT LIKE '0000%' THEN TRY_CAST(field AS TIMESTAMP) END) AS times,
        list_transform(fields, lambda field:
            CASE WHEN regexp_full_match(field, '[+-]?\d+')
                THEN TRY_CAST(field AS INTEGER) END) AS integers,
        list_transform(fields, lambda field:
            CASE WHEN regexp_full_match(field, '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)')
                THEN CAST(rtrim(field, 'dDfF') AS DOUBLE) END) AS numbers
    FROM split
)
SELECT
    file_name, line_no, line_text, landed_at,
    fields[1] AS vendor_id, times[2] AS pickup_time, times[3] AS dropoff_time,
    fields[4] AS store_and_fwd_flag, integers[5] AS ratecode_id, integers[6] AS pu_location_id,
    integers[7] AS do_location_id, integers[8] AS passenger_count, numbers[9] AS trip_distance,
    numbers[10] AS fare_amount, numbers[11] AS extra, numbers[12] AS mta_tax,
    numbers[13] AS tip_amount, numbers[14] AS tolls_amount, numbers[16] AS improvement_surcharge,
    numbers[17] AS total_amount, integers[18] AS payment_type, integers[19] AS trip_type,
    numbers[20] AS congestion_surcharge,
    list_min(list_concat(
        list_filter([1, 2], lambda i: times[i + 1] IS NULL),
        list_filter([4, 5, 6, 7, 17, 18], lambda i: integers[i + 1] IS NULL),
        list_filter([8, 9, 10, 11, 12, 13, 15, 16, 19], lambda i: numbers[i + 1] IS NULL)
    )) AS fault,
    CASE
        WHEN fault IS NULL THEN NULL
        WHEN fields[1] = 'VendorID' THEN 'header'
        WHEN len(fields) < 20 THEN 'field_count'
        WHEN fault IN (1, 2) THEN 'bad_time'
        WHEN fault IN (4, 5, 6, 7, 17, 18) THEN 'bad_integer'
        ELSE 'bad_number'
    END AS reason
FROM typed

WITH raised AS (
    SELECT message_id, msg_key, fields, amount * 1.1::DOUBLE AS value,
        trim(regexp_replace(abs(value)::VARCHAR, '\.|e.*', '', 'g'), '0') AS digits
    FROM card_records
    WHERE reason IS NULL
), printed AS (
    SELECT *, CASE
        WHEN isnan(value) THEN 'NaN'
        WHEN isinf(value) THEN if(value < 0, '-Infinity', 'Infinity')
        WHEN value = 0 OR (abs(value) >= 0.001 AND abs(value) < 1e7) THEN value::VARCHAR
        ELSE if(value < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
            || 'E' || split_part(printf('%.15e', value), 'e', 2)::INT
    END AS amount_text
    FROM raised
)
SELECT message_id, msg_key,
    'Transaction(' || array_to_string(fields[1:2] || [amount_text] || fields[4:6], ',') || ')'
        AS out_value
FROM printed

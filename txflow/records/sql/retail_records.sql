-- Every retail line, read both as written (fields, any_amount) and by the rules of cleaning.
-- Hexadecimal amounts, which DuckDB cannot read, are not covered.
SELECT
    *,
    string_split(rtrim(line_text, ','), ',') AS fields,
    list_transform(fields, lambda field:
        regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed,
    CASE WHEN regexp_full_match(trimmed[3], '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)')
        THEN CAST(rtrim(trimmed[3], 'dDfF') AS DOUBLE) END AS any_amount,
    CASE WHEN regexp_full_match(trimmed[2], '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(trimmed[2][1:7] || '20' || trimmed[2][8:9], '%d-%b-%Y')::DATE END AS day,
    CASE
        WHEN regexp_full_match(line_text, '\x{FEFF}?customer_id,trans_date,tran_amount') THEN 'header'
        WHEN len(fields) < 3 THEN 'field_count'
        WHEN trimmed[1] = '' THEN 'no_customer'
        WHEN day IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(trimmed[3], '[+-]?\d+(\.\d+)?') THEN 'bad_amount'
    END AS reason
FROM retail_lines

-- Every card message with its trimmed fields and the reason for rejecting it, if there is one.
-- Hexadecimal amounts, which DuckDB cannot read, are not covered.
SELECT
    *,
    fields[1] AS txn_number,
    fields[2] AS card_type,
    CASE WHEN regexp_full_match(fields[3], '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)')
        THEN CAST(rtrim(fields[3], 'dDfF') AS DOUBLE) END AS amount,
    fields[4] AS account_number,
    list_transform(fields[5:6], lambda field:
        CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d')
            AND field NOT LIKE '0000%' THEN TRY_CAST(field AS TIMESTAMP) END) AS times,
    times[2] AS event_time,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN len(fields) <> 6 THEN 'field_count'
        WHEN amount IS NULL THEN 'bad_amount'
    END AS reason
FROM (
    SELECT *, list_transform(string_split(rtrim(msg_value, ','), ','), lambda field:
        regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
    FROM card_messages
)

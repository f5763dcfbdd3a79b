WITH judged AS (
    SELECT txn_number, account_number, amount, median(amount) OVER account AS median_amount
    FROM card_ledger
    WHERE isfinite(amount) AND account_number <> ''
    WINDOW account AS (PARTITION BY account_number)
    QUALIFY count(*) OVER account >= 5
)
SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY account_number) AS median_deviation
FROM judged
QUALIFY amount - (median_amount + 10 * median_deviation) > 0.001

WITH RECURSIVE priced AS (
    SELECT card_type, amount FROM card_ledger WHERE isfinite(amount)
), passes AS (
    SELECT card_type, count(*) AS total, count(*) AS kept, avg(amount) AS mean,
        stddev_pop(amount) AS deviation, min(amount) AS low, max(amount) AS high
    FROM priced
    GROUP BY card_type
    UNION ALL
    SELECT passes.card_type, total, count(*), avg(amount), stddev_pop(amount), min(amount), max(amount)
    FROM passes JOIN priced ON passes.card_type IS NOT DISTINCT FROM priced.card_type
    WHERE amount BETWEEN low AND high AND abs(amount - mean) <= 4 * deviation
    GROUP BY passes.card_type, total, kept
    HAVING count(*) < kept
)
SELECT card_type, kept, total - kept AS removed, mean AS clipped_avg, high AS max_kept
FROM passes
QUALIFY kept = min(kept) OVER (PARTITION BY card_type)

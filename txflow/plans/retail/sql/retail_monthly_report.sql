SELECT pieces[2] AS month_text, pieces[3] AS year_text, count(*) AS purchases,
    avg(any_amount) AS avg_amount, count(*) FILTER (any_amount > 100) AS high_value_purchases
FROM (SELECT *, string_split(rtrim(fields[2], '-'), '-') AS pieces FROM retail_records)
WHERE line_no <> 1 AND isfinite(any_amount) AND len(pieces) >= 3
GROUP BY ALL

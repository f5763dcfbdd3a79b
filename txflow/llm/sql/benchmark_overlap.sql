WITH split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, size, unnest(generate_series(1, len(words) - size + 1)) AS first,
           unnest(list_transform(generate_series(1, len(words) - size + 1),
                                 lambda n: array_to_string(words[n:n + size - 1], ' '))) AS phrase
    FROM split JOIN lengths ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT text.id, item.id::VARCHAR AS item_id,
           unnest(range(text.first, text.first + text.size)) AS word
    FROM windows text JOIN windows item USING (phrase) WHERE item.is_item AND NOT text.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item

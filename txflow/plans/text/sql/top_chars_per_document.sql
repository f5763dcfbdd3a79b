SELECT doc_id,
    row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, unicode(char_text))::INT AS place,
    char_text, count(*) AS occurrences
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '(?s).')) AS char_text FROM documents)
GROUP BY doc_id, char_text
QUALIFY place <= 5

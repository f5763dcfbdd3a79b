SELECT unicode(char_text) AS code_point, char_text, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '(?s).')) AS char_text FROM documents)
GROUP BY char_text

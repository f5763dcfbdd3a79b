-- One row per occurrence of a word in the documents.
SELECT lang, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word
FROM documents

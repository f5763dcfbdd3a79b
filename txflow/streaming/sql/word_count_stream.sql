SELECT word, count(*) AS occurrences
FROM document_words
GROUP BY word

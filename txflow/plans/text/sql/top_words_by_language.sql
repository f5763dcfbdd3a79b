SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS place,
    word, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS word_share
FROM document_words
GROUP BY lang, word
QUALIFY place <= 20

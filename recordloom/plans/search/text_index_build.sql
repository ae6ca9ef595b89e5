WITH
-- include: search_corpus
entries AS (SELECT * FROM occurrences JOIN weights USING (doc_id, word))
SELECT word, doc_id, f::INT AS occurrences, doc_length::INT AS doc_words, holders AS doc_count, weight AS score
FROM entries

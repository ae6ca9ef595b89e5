WITH
-- include: search_corpus
allowed AS (SELECT doc_id FROM documents WHERE lang IN ('de', 'fr'))
SELECT vec_id AS doc_id, (1 + list_cosine_similarity(centre, v)) / 2 AS score
FROM centres, usable WHERE centres.label = 0 AND vec_id IN (FROM allowed)
ORDER BY round(score, 9) DESC, vec_id LIMIT 10

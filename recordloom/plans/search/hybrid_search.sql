WITH
-- include: search_corpus
scores AS (
    SELECT 'textSearch' AS branch, doc_id, sum(weight) AS raw_score, raw_score * 0.1 / 10 AS score
    FROM weights WHERE word IN ('thanea', 'attion', 'erble') GROUP BY doc_id
    UNION ALL
    SELECT 'vectorSearch', vec_id, (1 + list_cosine_similarity(centre, v)) / 2 AS raw_score, raw_score * 0.9 / 40
    FROM centres, usable WHERE centres.label = 0 AND vec_id IN (SELECT doc_id FROM documents)
),
best AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY branch ORDER BY round(score, 9) DESC, doc_id) <= 5
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, doc_id, branch)::INT AS hit_nbr FROM best

WITH
-- include: search_corpus
scores AS (
    SELECT centres.label AS search_label, vec_id, (1 + list_cosine_similarity(centre, v)) / 2 AS score,
           unnest(CASE WHEN centres.label = usable.label THEN ['all', 'filtered'] ELSE ['all'] END) AS search_scope
    FROM centres, usable
)
SELECT search_label, search_scope,
       row_number() OVER (PARTITION BY search_label, search_scope
                          ORDER BY round(score, 9) DESC, vec_id)::INT AS hit_nbr,
       vec_id, score
FROM scores
QUALIFY hit_nbr <= 5

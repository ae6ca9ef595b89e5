WITH
-- include: search_corpus
terms AS (SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word FROM benchmark),
scores AS (SELECT item_id, doc_id, sum(weight) AS score FROM terms JOIN weights USING (word) GROUP BY 1, 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id)::INT AS hit_nbr,
       doc_id, score
FROM scores
QUALIFY hit_nbr <= 5

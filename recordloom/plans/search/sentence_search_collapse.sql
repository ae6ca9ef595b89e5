WITH pieces AS (
    SELECT doc_id, source, unnest(string_split(
        regexp_replace(trim(regexp_replace(text, '[\s\v]+', ' ', 'g'), ' '), '([.!?]) ', '\1' || chr(10), 'g'),
        chr(10)
    )) AS sentence
    FROM documents
)
SELECT sentence,
       len(list_intersect(['thanea', 'attion', 'erble'],
                          regexp_extract_all(lower(sentence), '[\pL\pN]+')))::INT AS score,
       count(*) AS copies, min(doc_id) AS first_doc_id, first(source ORDER BY doc_id) AS first_source
FROM pieces
WHERE length(sentence) >= 25 AND score > 0
GROUP BY sentence

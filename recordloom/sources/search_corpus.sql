-- The BM25 weight of each word in each document, the usable vectors, and each label's mean.
occurrences AS (
    SELECT doc_id, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY doc_id) AS doc_length
    FROM (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word FROM documents)
    GROUP BY doc_id, word
),
corpus AS (SELECT count(DISTINCT doc_id) AS size, sum(f) / size AS mean_length FROM occurrences),
weights AS (
    SELECT doc_id, word, count(*) OVER (PARTITION BY word) AS holders,
           ln(1 + (size - holders + 0.5) / (holders + 0.5))
               * f / (f + 1.2 * (0.25 + 0.75 * doc_length / mean_length)) AS weight
    FROM occurrences, corpus
),
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
centres AS (
    SELECT label, list(mean ORDER BY axis) AS centre
    FROM (SELECT label, axis, avg(x) AS mean
          FROM usable, unnest(v) WITH ORDINALITY AS elements(x, axis) GROUP BY label, axis)
    WHERE label IS NOT NULL
    GROUP BY label
    HAVING bool_or(mean <> 0)
),

WITH logged AS (
    SELECT DISTINCT *, CASE WHEN operation_type = 'delete' THEN document_key ELSE full_document END AS image
    FROM change_events
    WHERE ns NOT IN ('test.mytest', 'test.mytest2') AND document_key IS NOT NULL
      AND operation_type IN ('insert', 'update', 'replace', 'delete')
)
SELECT seq, operation_type, substr(ns, strpos(ns, '.') + 1) AS collection_name, document_key,
       CASE WHEN operation_type <> 'delete' THEN coalesce(full_document, 'ERROR Missing document')
            ELSE coalesce(lag(image IGNORE NULLS) OVER (PARTITION BY ns, document_key ORDER BY seq), document_key)
       END AS logged_document
FROM logged

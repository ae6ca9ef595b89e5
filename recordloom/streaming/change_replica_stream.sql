SELECT ns, document_key, full_document, seq, cluster_time
FROM change_events
WHERE ns NOT IN ('test.mytest', 'test.mytest2') AND document_key IS NOT NULL
  AND (operation_type = 'delete'
       OR operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY ns, document_key ORDER BY seq DESC) = 1 AND operation_type <> 'delete'

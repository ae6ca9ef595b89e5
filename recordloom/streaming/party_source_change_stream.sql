WITH
-- include: changed_documents
updates AS (
    SELECT document_key, seq, j, json_keys(try_cast(updated_fields AS JSON)) AS paths,
           len(list_filter(paths, lambda p: starts_with(p, 'sources.claim_customers.'))) > 0 AS for_claims,
           len(list_filter(paths, lambda p: starts_with(p, 'sources.rx_customers.'))) > 0 AS for_rx
    FROM changed_documents
    WHERE ns = 'master.party' AND operation_type = 'update' AND document_key IS NOT NULL
)
SELECT document_key,
       last(j ->> '$.sources.claim_customers.is_active' ORDER BY seq) FILTER (for_claims) AS is_active,
       last(j ->> '$.sources.rx_customers.title' ORDER BY seq) FILTER (for_rx) AS title,
       last(j ->> '$.sources.rx_customers.suffix' ORDER BY seq) FILTER (for_rx) AS suffix,
       count(*) FILTER (for_claims) + count(*) FILTER (for_rx) AS history_entries
FROM updates
WHERE for_claims OR for_rx
GROUP BY document_key

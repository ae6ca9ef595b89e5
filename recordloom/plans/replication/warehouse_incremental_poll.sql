WITH changes(doc_type, row_key, modified_at) AS (
    SELECT 'providers_change', provider_id, modified_at FROM providers
    UNION ALL SELECT 'members_change', id::VARCHAR, modified_at FROM members
    UNION ALL SELECT 'claims_change', id::VARCHAR, modified_at FROM claims
    UNION ALL SELECT 'claim_lines_change', id::VARCHAR, modified_at FROM claim_lines
)
SELECT *, max(modified_at) OVER (PARTITION BY doc_type) AS final_mark
FROM changes
WHERE modified_at > TIMESTAMP '2025-06-18'

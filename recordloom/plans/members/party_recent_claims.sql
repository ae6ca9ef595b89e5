WITH
-- include: current_entities
-- include: party_sources
lists AS (
    SELECT party_id, member_id,
           CASE source_system WHEN 'claim_customers' THEN 'medical_claims' ELSE 'rx_claims' END AS claim_list
    FROM attached
)
SELECT party_id, claim_list,
       row_number() OVER (PARTITION BY party_id, claim_list ORDER BY created_at DESC, id DESC)::INT AS recency,
       claim_id, created_at, claim_status
FROM lists JOIN current_claims ON patient_id = member_id
QUALIFY recency <= 10

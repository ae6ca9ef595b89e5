WITH
-- include: current_entities
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY patient_id ORDER BY claim_id) - 1) // 50 + 1 AS page
    FROM current_claims
),
summaries AS (
    SELECT patient_id AS member_id, page,
           list(struct_pack(claim_id, claim_type, claim_status, service_end_date,
                            attending_provider_id, place_of_service) ORDER BY claim_id) AS listed
    FROM paged GROUP BY patient_id, page
),
embedded AS (
    SELECT provider_id,
           struct_pack(provider_id, npi, first_name, last_name, birth_date, gender) AS primary_provider
    FROM providers
)
SELECT member_id, coalesce(page, 1)::INT AS page_nbr,
       CASE WHEN provider_id IS NULL THEN primary_provider_id END AS primary_provider_id,
       primary_provider, coalesce(listed, []) AS claim_summaries
FROM current_members
LEFT JOIN embedded ON provider_id = primary_provider_id
LEFT JOIN summaries USING (member_id)

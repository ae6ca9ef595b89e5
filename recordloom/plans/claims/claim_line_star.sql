WITH
-- include: current_entities
headers AS (
    SELECT claim_id, claim_status, place_of_service,
           last_name AS patient_last_name, birth_date AS patient_birth_date
    FROM current_claims JOIN current_members ON member_id = patient_id
)
SELECT id AS line_id, claim_id, procedure_code, claim_status, place_of_service,
       patient_last_name, patient_birth_date,
       attending.last_name AS attending_last_name, ordering.last_name AS ordering_last_name,
       referring.last_name AS referring_last_name, operating.last_name AS operating_last_name
FROM claim_lines
JOIN headers USING (claim_id)
JOIN providers attending ON attending.provider_id = attending_provider_id
JOIN providers ordering ON ordering.provider_id = ordering_provider_id
JOIN providers referring ON referring.provider_id = referring_provider_id
JOIN providers operating ON operating.provider_id = operating_provider_id

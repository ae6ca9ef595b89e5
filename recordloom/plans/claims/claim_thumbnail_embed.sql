WITH
-- include: current_entities
attending AS (
    SELECT provider_id AS attending_provider_id,
           struct_pack(last_name, first_name, birth_date, gender, npi) AS attending_provider
    FROM providers
),
patients AS (
    SELECT member_id AS patient_id,
           struct_pack(last_name, first_name, birth_date, gender, phone) AS patient_member
    FROM current_members
)
SELECT id, claim_id, attending_provider, patient_member
FROM claims LEFT JOIN attending USING (attending_provider_id) LEFT JOIN patients USING (patient_id)

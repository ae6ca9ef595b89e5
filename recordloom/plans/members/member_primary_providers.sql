WITH
-- include: current_entities
chosen AS (SELECT provider_id AS primary_provider_id, npi, last_name AS provider_last_name, specialties FROM providers)
SELECT member_id, first_name, last_name, primary_provider_id, npi, provider_last_name, specialties
FROM current_members JOIN chosen USING (primary_provider_id)

WITH
-- include: current_entities
dental AS (SELECT * FROM current_claims WHERE claim_type = 'Dental')
SELECT coalesce(place_of_service, 'unknown') AS place_of_service, count(*) AS claim_count,
       avg(2025 - year(birth_date)) AS avg_age,
       avg(DATE '2025-07-01' - service_from_date::DATE) AS avg_claim_days
FROM dental JOIN current_members ON member_id = patient_id
GROUP BY 1

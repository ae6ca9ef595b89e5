WITH
-- include: current_entities
searchable AS (
    SELECT c.*, m.last_name AS patient_last_name, p.last_name AS provider_last_name
    FROM current_claims c
    JOIN current_members m ON m.member_id = c.patient_id
    JOIN providers p ON p.provider_id = c.attending_provider_id
),
matches AS (
    SELECT 'claim_type=Dental' AS request, * FROM searchable WHERE claim_type = 'Dental'
    UNION ALL
    SELECT 'claim_type=Medical&place_of_service=School', * FROM searchable
    WHERE claim_type = 'Medical' AND place_of_service = 'School'
    UNION ALL
    SELECT 'sequence_id=1&claim_status=800', * FROM searchable WHERE sequence_id = 1 AND claim_status = '800'
    UNION ALL
    SELECT 'claim_type=dental', * FROM searchable WHERE claim_type = 'dental'
),
paid AS (
    SELECT claim_id, list(claimline_id ORDER BY claimline_id) AS ids
    FROM current_lines WHERE payment IS NOT NULL GROUP BY claim_id
)
SELECT request, claim_id, count(*) OVER (PARTITION BY request) AS record_count,
       record_count > 200 AS too_many, patient_last_name, provider_last_name,
       coalesce(ids, []) AS claimline_ids
FROM matches LEFT JOIN paid USING (claim_id)
QUALIFY row_number() OVER (PARTITION BY request ORDER BY claim_id) <= 200

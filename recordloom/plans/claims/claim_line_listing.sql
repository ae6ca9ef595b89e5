WITH
-- include: current_entities
billed AS (SELECT claim_id, claimline_id, procedure_code, payment.paid_amount AS paid_amount FROM current_lines)
SELECT claim_id, patient_id, claim_status, claimline_id, procedure_code, paid_amount
FROM current_claims LEFT JOIN billed USING (claim_id)

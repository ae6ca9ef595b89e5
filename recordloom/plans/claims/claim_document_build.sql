WITH
-- include: current_entities
line_lists AS (
    SELECT claim_id,
           list({claimline_id: claimline_id, procedure_code: procedure_code, quantity: quantity,
                 diagnosis_codes: coalesce(diagnosis_codes, []), payment: payment} ORDER BY id) AS lines
    FROM current_lines GROUP BY claim_id
),
patients AS (
    SELECT member_id AS patient_id,
           {member_id: member_id, first_name: first_name, last_name: last_name,
            birth_date: birth_date} AS member_detail
    FROM current_members
)
SELECT claim_id, claim_status, coalesce(diagnosis_codes, []) AS diagnosis_codes,
       coalesce(notes, []) AS notes, coalesce(payments, []) AS payments,
       coalesce(lines, []) AS claim_lines, member_detail
FROM current_claims LEFT JOIN line_lists USING (claim_id) LEFT JOIN patients USING (patient_id)

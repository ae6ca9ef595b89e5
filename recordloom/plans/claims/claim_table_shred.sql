SELECT 'claim_diagnosiscode' AS child_table, id AS parent_id, n::INT AS child_nbr, claim_id,
       e AS text_value, NULL::DOUBLE AS paid_amount, NULL::DOUBLE AS patient_paid_amount
FROM claims, unnest(diagnosis_codes) WITH ORDINALITY AS children(e, n)
UNION ALL
SELECT 'claim_notes', id, n::INT, claim_id, e, NULL, NULL
FROM claims, unnest(notes) WITH ORDINALITY AS children(e, n)
UNION ALL
SELECT 'claim_payment', id, n::INT, claim_id, NULL, e.paid_amount, e.patient_paid_amount
FROM claims, unnest(payments) WITH ORDINALITY AS children(e, n)
UNION ALL
SELECT 'claim_claimline_diagnosiscodes', id, n::INT, claim_id, e, NULL, NULL
FROM claim_lines, unnest(diagnosis_codes) WITH ORDINALITY AS children(e, n)
UNION ALL
SELECT 'claim_claimline_payment', id, 1, claim_id, NULL, payment.paid_amount, payment.patient_paid_amount
FROM claim_lines WHERE payment IS NOT NULL

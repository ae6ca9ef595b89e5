WITH
-- include: current_entities
inserts AS (
    SELECT try_cast(full_document AS JSON) AS j FROM change_events
    WHERE ns = 'health.payments' AND operation_type = 'insert' AND document_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_key ORDER BY seq) = 1
),
added AS (
    SELECT j ->> 'claim_id' AS claim_id, count(*) AS added_count,
           sum(try_cast((j -> 'patient_paid_amount')::VARCHAR AS DOUBLE)) AS added_total
    FROM inserts WHERE json_type(j, 'claim_id') = 'VARCHAR' GROUP BY 1
),
totals AS (
    SELECT claim_id, patient_id, coalesce(added_count, 0) AS posted,
           posted + coalesce(len(payments), 0) AS payment_count,
           coalesce(added_total, 0)
               + coalesce(list_sum(list_transform(payments, lambda p: p.patient_paid_amount)), 0) AS claim_total
    FROM current_claims LEFT JOIN added USING (claim_id)
)
SELECT *, CASE WHEN patient_id IS NOT NULL
               THEN sum(claim_total) OVER (PARTITION BY patient_id) END AS member_total
FROM totals

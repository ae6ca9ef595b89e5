WITH
-- include: changed_documents
latest AS (
    SELECT j ->> 'claim_id' AS claim_id, j ->> 'claim_claimline_id' AS line_id, j
    FROM changed_documents
    WHERE ns = 'health.claims_raw' AND operation_type IN ('insert', 'update')
      AND json_type(j, 'claim_id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY claim_id, line_id ORDER BY seq DESC) = 1
),
line_lists AS (
    SELECT claim_id, list({
        claim_claimline_id: line_id, procedurecode: j ->> 'procedurecode', quantity: j ->> 'quantity',
        adjudicationdate: make_timestamp(try_cast((j -> 'adjudicationdate')::VARCHAR AS BIGINT))
    } ORDER BY line_id) AS listed
    FROM latest WHERE line_id IS NOT NULL GROUP BY claim_id
)
SELECT claim_id, j ->> 'patient_id' AS patient_id, j ->> 'claimstatus' AS claimstatus,
       make_timestamp(try_cast((j -> 'servicefromdate')::VARCHAR AS BIGINT)) AS servicefromdate,
       make_timestamp(try_cast((j -> 'modified_at')::VARCHAR AS BIGINT)) AS modified_at,
       coalesce(listed, []) AS claimlines
FROM latest LEFT JOIN line_lists USING (claim_id)
WHERE line_id IS NULL

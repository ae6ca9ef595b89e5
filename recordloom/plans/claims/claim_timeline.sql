WITH status_names(claim_status, status_name) AS (
    VALUES ('500', 'submitted'), ('600', 'adjudicating'), ('700', 'preliminary-approval'),
           ('701', 'information-requested'), ('720', 'type_change'), ('721', 'rejected'),
           ('727', 'deductible-not-met'), ('770', 'out-of-network'), ('800', 'approved')
)
SELECT update_id, claim_id,
       row_number() OVER (PARTITION BY claim_id ORDER BY updated_at, update_id)::INT AS step_nbr,
       step_nbr = 1 AS is_header, updated_at, claim_type,
       claim_status || '-' || coalesce(status_name, 'unknown') AS status_label
FROM (SELECT DISTINCT * FROM claim_updates) LEFT JOIN status_names USING (claim_status)

WITH
-- include: current_entities
kept AS (
    SELECT u, c,
           CASE WHEN row_number() OVER earlier = 1 THEN c.sequence_id
                ELSE lag(u.sequence_id::BIGINT) OVER earlier + 1 END AS old_sequence
    FROM (SELECT DISTINCT * FROM claim_updates) u JOIN current_claims c ON c.claim_id = u.claim_id
    WINDOW earlier AS (PARTITION BY u.claim_id ORDER BY update_id)
    QUALIFY c.claim_status_text IS DISTINCT FROM 'initiating' OR lead(update_id) OVER earlier IS NULL
),
compared(u, field_name, old_value, new_value) AS (
    SELECT u,
           unnest(['sequence_id', 'claim_status', 'claim_status_text', 'claim_status_date', 'claim_type',
                   'plan_id', 'subscriber_id', 'prior_authorization', 'service_facility_id', 'service_end_date']),
           unnest([old_sequence::VARCHAR, c.claim_status, c.claim_status_text, c.claim_status_date::VARCHAR,
                   c.claim_type, c.plan_id, c.subscriber_id, c.prior_authorization::VARCHAR,
                   c.service_facility_id, c.service_end_date::VARCHAR]),
           unnest([u.sequence_id::VARCHAR, u.claim_status, u.claim_status_text, u.claim_status_date::VARCHAR,
                   u.claim_type, u.plan_id, u.subscriber_id, u.prior_authorization::VARCHAR,
                   u.service_facility_id, u.service_end_date::VARCHAR])
    FROM kept
)
SELECT u.update_id AS update_id, field_name, u.claim_id AS claim_id, u.updated_at AS updated_at,
       CASE WHEN field_name LIKE '%date' THEN old_value[:19] ELSE old_value END AS old_value,
       CASE WHEN field_name LIKE '%date' THEN new_value[:19] ELSE new_value END AS new_value
FROM compared
WHERE compared.old_value IS DISTINCT FROM compared.new_value

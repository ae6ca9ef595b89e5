WITH
-- include: current_entities
judged AS (
    SELECT DISTINCT update_id, claim_id, member_id, contact_preference,
           CASE WHEN id IS NULL THEN 'unknown_member' WHEN contact_preference = 'none' THEN 'opted_out'
                WHEN contact_preference IN ('email', 'sms', 'mail') THEN NULL ELSE 'no_preference' END AS reason
    FROM claim_updates LEFT JOIN current_members USING (member_id)
)
SELECT update_id, claim_id, member_id, CASE WHEN reason IS NULL THEN 'sent' ELSE 'suppressed' END AS outcome,
       CASE WHEN reason IS NULL THEN contact_preference END AS channel, reason
FROM judged

WITH numbered AS (
    SELECT id, member_id, try_cast(regexp_extract(member_id, '^M-([0-9]{1,18})$', 1) AS BIGINT) AS n
    FROM members
)
SELECT id, member_id AS old_member_id,
       CASE WHEN n >= 50 THEN 'M-' || (n - 50) ELSE member_id END AS new_member_id,
       (SELECT count(DISTINCT claim_id) FROM claims WHERE patient_id = member_id) AS claim_count
FROM numbered

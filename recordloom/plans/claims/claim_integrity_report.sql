WITH checks(n, check_kind, column_name) AS (
    VALUES (1, 'orphan', 'claims.patient_id'), (2, 'orphan', 'claims.attending_provider_id'),
           (3, 'orphan', 'members.primary_provider_id'), (4, 'orphan', 'claim_lines.claim_id'),
           (5, 'orphan', 'claim_updates.claim_id'), (6, 'repeated', 'claims.claim_id'),
           (7, 'repeated', 'claim_lines.claimline_id'), (8, 'repeated', 'members.member_id')
),
judged(n, v, bad) AS (
    SELECT 1, patient_id, patient_id NOT IN (SELECT member_id FROM members) FROM claims
    UNION ALL
    SELECT 2, attending_provider_id, attending_provider_id NOT IN (SELECT provider_id FROM providers) FROM claims
    UNION ALL
    SELECT 3, primary_provider_id, primary_provider_id NOT IN (SELECT provider_id FROM providers) FROM members
    UNION ALL
    SELECT 4, claim_id, claim_id NOT IN (SELECT claim_id FROM claims) FROM claim_lines
    UNION ALL
    SELECT 5, claim_id, claim_id NOT IN (SELECT claim_id FROM claims) FROM claim_updates
    UNION ALL
    SELECT 6, claim_id, count(*) OVER (PARTITION BY claim_id) > 1 FROM claims
    UNION ALL
    SELECT 7, claimline_id, count(*) OVER (PARTITION BY claimline_id) > 1 FROM claim_lines
    UNION ALL
    SELECT 8, member_id, count(*) OVER (PARTITION BY member_id) > 1 FROM members
)
SELECT check_kind, column_name, count(judged.n) AS checked_rows, count(judged.n) - count(v) AS null_rows,
       count(DISTINCT v) FILTER (bad) AS bad_keys, count(v) FILTER (bad) AS bad_rows
FROM checks LEFT JOIN judged ON judged.n = checks.n
GROUP BY check_kind, column_name

-- The last loaded row of each business key.
current_claims AS (
    SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY id DESC) = 1
),
current_lines AS (
    SELECT * FROM claim_lines QUALIFY row_number() OVER (PARTITION BY claimline_id ORDER BY id DESC) = 1
),
current_members AS (
    SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY id DESC) = 1
),

-- The parties, and the record of each other system that is attached to one.
parties AS (SELECT id AS party_id, * FROM members WHERE source_system = 'provider_info'),
attached AS (
    SELECT party_id, m.*
    FROM members m
    JOIN (SELECT last_name, first_name, min(party_id) AS party_id FROM parties GROUP BY 1, 2)
        USING (last_name, first_name)
    WHERE source_system IN ('claim_customers', 'rx_customers')
    QUALIFY row_number() OVER (PARTITION BY party_id, source_system ORDER BY id DESC) = 1
),

WITH
-- include: party_sources
promotions AS (
    SELECT party_id, list(source_system ORDER BY source_system) AS systems FROM attached GROUP BY party_id
)
SELECT p.party_id, c.is_active, r.title, r.suffix,
       coalesce(p.phone, c.phone, r.phone) AS phone, coalesce(p.email, c.email, r.email) AS email,
       coalesce(p.birth_date, c.birth_date, r.birth_date) AS birth_date,
       '1.' || coalesce(len(systems), 0) AS party_version, coalesce(systems, []) AS promoted_from
FROM parties p
LEFT JOIN attached c ON c.party_id = p.party_id AND c.source_system = 'claim_customers'
LEFT JOIN attached r ON r.party_id = p.party_id AND r.source_system = 'rx_customers'
LEFT JOIN promotions ON promotions.party_id = p.party_id

WITH
-- include: party_sources
records AS (SELECT * FROM parties UNION ALL SELECT * FROM attached),
addresses(party_id, source_system, source_id, type, street, city, state, zipcode) AS (
    SELECT party_id, source_system, id, COLUMNS('^address1_') FROM records
    UNION ALL
    SELECT party_id, source_system, id, COLUMNS('^address2_') FROM records
)
SELECT * FROM addresses WHERE coalesce(type, street, city, state, zipcode) IS NOT NULL

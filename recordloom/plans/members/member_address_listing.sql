WITH
-- include: current_entities
addresses(member_id, nbr, address_type, street, city, state_code, zipcode) AS (
    SELECT member_id, 1, address1_type, address1_street, address1_city, address1_state, address1_zipcode
    FROM current_members
    UNION ALL
    SELECT member_id, 2, address2_type, address2_street, address2_city, address2_state, address2_zipcode
    FROM current_members
)
SELECT member_id, coalesce(nbr, 0) AS address_nbr, first_name, last_name,
       address_type, city, state_code, zipcode
FROM current_members
LEFT JOIN (SELECT * FROM addresses
           WHERE coalesce(address_type, street, city, state_code, zipcode) IS NOT NULL) USING (member_id)

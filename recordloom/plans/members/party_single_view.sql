WITH
-- include: party_sources
source_ids AS (
    SELECT party_id, max(id) FILTER (source_system = 'claim_customers') AS claim_source_id,
           max(id) FILTER (source_system = 'rx_customers') AS rx_source_id,
           list(source_system ORDER BY source_system) AS systems
    FROM attached GROUP BY party_id
)
SELECT party_id, first_name, last_name, birth_date,
       [{type: address1_type, street: address1_street, city: address1_city,
         state: address1_state, zipcode: address1_zipcode},
        {type: address2_type, street: address2_street, city: address2_city,
         state: address2_state, zipcode: address2_zipcode}] AS addresses,
       claim_source_id, rx_source_id, list_concat(['provider_info'], systems) AS history_sources,
       '1.0' AS party_version
FROM parties LEFT JOIN source_ids USING (party_id)

WITH judged AS (
    SELECT id, member_id,
           list_filter([
               CASE WHEN 'marrowen' IN regexp_extract_all(lower(last_name), '[\pL\pN]+') THEN 'last_name' END,
               CASE WHEN birth_date = DATE '1980-01-01' THEN 'birth_date' END,
               CASE WHEN 'tavi' IN regexp_extract_all(lower(first_name), '[\pL\pN]+') THEN 'first_name' END,
               CASE WHEN '00417' IN (address1_zipcode, address2_zipcode) THEN 'zipcode' END
           ], lambda clause: clause IS NOT NULL) AS matched
    FROM members
)
SELECT id, member_id, len(matched)::INT AS score, matched FROM judged WHERE score > 0

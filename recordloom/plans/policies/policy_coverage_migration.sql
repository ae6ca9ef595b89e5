WITH
-- include: landed_lines
-- include: policy_documents
offers AS (
    SELECT id AS product_id,
           from_json(j -> 'coverage', '[{"name": "VARCHAR", "coverage_type": "VARCHAR",
                     "limits": [{"limit_type": "VARCHAR", "limit_value": "DOUBLE"}]}]') AS covers
    FROM policy_documents WHERE file_kind = 'product'
)
SELECT id AS policy_id, j ->> '$.holder.member_id' AS holder_member_id,
       try_strptime(j ->> 'expiration_date', '%Y-%m-%d')::DATE AS expiration_date,
       try_cast((j -> 'premium')::VARCHAR AS DOUBLE) AS premium,
       list_transform(coalesce(covers, []), lambda c: CASE WHEN c IS NOT NULL THEN
           {name: c.name, coverage_type: c.coverage_type, limits: coalesce(c.limits, [])} END) AS coverage,
       '1.0' AS policy_version
FROM policy_documents JOIN offers ON product_id = (j ->> 'product_id')
WHERE file_kind = 'policy'

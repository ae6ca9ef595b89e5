WITH
-- include: landed_lines
-- include: policy_documents
products AS (SELECT id AS product_id FROM policy_documents WHERE file_kind = 'product')
SELECT product_id, row_number() OVER (ORDER BY product_id) AS row_id, 'PV-5555' AS product_version_id,
       '1.0' AS version_name, TIMESTAMP '2025-07-01' AS start_date, NULL::TIMESTAMP AS end_date,
       true AS is_active
FROM products

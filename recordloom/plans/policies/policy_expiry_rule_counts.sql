WITH
-- include: landed_lines
-- include: policy_documents
due AS (
    SELECT try_cast((j -> '$.policy_details.year')::VARCHAR AS BIGINT) AS model_year,
           try_strptime(j ->> 'expiration_date', '%Y-%m-%d') AS expiry
    FROM policy_documents
    WHERE file_kind = 'policy' AND (j ->> 'policy_type') = 'auto'
      AND expiry > DATE '2025-07-01' AND expiry < DATE '2025-08-01'
)
SELECT limits.y::INT AS year_limit, count(model_year) AS policy_count
FROM range(2010, 2025, 2) AS limits(y) LEFT JOIN due ON model_year < limits.y
GROUP BY year_limit

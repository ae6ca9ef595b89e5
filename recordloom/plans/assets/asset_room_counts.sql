WITH tags AS (
    SELECT asset_id, location_id, 'building' AS rtype, location_id AS rvalue FROM assets
    UNION
    SELECT asset_id, location_id, p.rtype, p.rvalue
    FROM assets, unnest(parents) AS tagged(p)
    WHERE p.rtype IN ('floor', 'room') AND p.rvalue IS NOT NULL
)
SELECT location_id, rtype, rvalue, count(*) AS asset_count
FROM tags
WHERE location_id IS NOT NULL
GROUP BY location_id, rtype, rvalue

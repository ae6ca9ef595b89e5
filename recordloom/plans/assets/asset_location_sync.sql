WITH
-- include: landed_lines
-- include: locations
joined AS (SELECT * FROM assets LEFT JOIN locations USING (location_id))
SELECT asset_id, location_id,
       CASE WHEN location_id IS NULL THEN 'unassigned' WHEN has_point IS NULL THEN 'unknown'
            WHEN has_point THEN 'synced' ELSE 'no_point' END AS outcome,
       name AS location_name, city,
       CASE WHEN has_point THEN longitude ELSE geo.coordinates[1] END AS longitude,
       CASE WHEN has_point THEN latitude ELSE geo.coordinates[2] END AS latitude
FROM joined

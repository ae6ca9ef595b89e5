WITH
-- include: landed_lines
-- include: locations
move_orders AS (
    SELECT f[1] AS origin, f[2] AS target FROM csv_records WHERE file_kind = 'asset_move'
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_path DESC, line_nbr DESC) = 1
)
SELECT asset_id,
       CASE WHEN origin IS NULL THEN 'kept' WHEN target IS NULL THEN 'unassigned'
            WHEN has_point THEN 'moved' ELSE 'rejected' END AS outcome,
       CASE WHEN outcome IN ('moved', 'unassigned') THEN target ELSE a.location_id END AS location_id,
       CASE WHEN has_point THEN l.longitude ELSE geo.coordinates[1] END AS longitude,
       CASE WHEN has_point THEN l.latitude ELSE geo.coordinates[2] END AS latitude
FROM assets a
LEFT JOIN move_orders ON origin = a.location_id
LEFT JOIN locations l ON l.location_id = target

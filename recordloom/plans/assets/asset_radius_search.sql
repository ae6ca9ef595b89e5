WITH measured AS (
    SELECT asset_id, asset_name, tenant_id, geo.coordinates[1] AS lon, geo.coordinates[2] AS lat,
           2 * 6378100 * asin(least(1, sqrt(
               pow(sin(radians(lat - 39.00622) / 2), 2)
               + cos(radians(39.00622)) * cos(radians(lat)) * pow(sin(radians(lon + 76.72803) / 2), 2)
           ))) AS distance_m
    FROM assets
    WHERE len(geo.coordinates) = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)
SELECT asset_id, asset_name, tenant_id, distance_m,
       row_number() OVER (ORDER BY distance_m, asset_id) AS nearness
FROM measured
WHERE distance_m <= 160000

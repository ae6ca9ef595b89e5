WITH circles(circle_nbr, centre_lon, centre_lat, radius_m) AS (
    VALUES (1, -76.72803, 39.00622, 160000), (2, 179.9, -17.5, 200000), (3, 0, -89, 900000)
),
measured AS (
    SELECT *, geo.coordinates[1] AS lon, geo.coordinates[2] AS lat,
           2 * 6378100 * asin(least(1, sqrt(
               pow(sin(radians(lat - centre_lat) / 2), 2)
               + cos(radians(centre_lat)) * cos(radians(lat)) * pow(sin(radians(lon - centre_lon) / 2), 2)
           ))) AS distance_m
    FROM assets, circles
    WHERE len(geo.coordinates) = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)
SELECT circle_nbr, asset_id, asset_name, tenant_id, distance_m,
       row_number() OVER (PARTITION BY circle_nbr ORDER BY distance_m, asset_id) AS nearness
FROM measured
WHERE distance_m <= radius_m

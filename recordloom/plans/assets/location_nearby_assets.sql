WITH
-- include: landed_lines
-- include: locations
centres AS MATERIALIZED (
    SELECT * FROM locations WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
points AS MATERIALIZED (
    SELECT asset_id, geo.coordinates[1] AS lon, geo.coordinates[2] AS lat FROM assets
    WHERE len(geo.coordinates) = 2 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
),
near AS (
    SELECT location_id, asset_id,
           2 * 6378100 * asin(least(1, sqrt(
               pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)
           ))) AS metres
    FROM centres JOIN points ON lat BETWEEN latitude - 0.15 AND latitude + 0.15
    WHERE metres <= 16000
)
SELECT location_id, count(asset_id) AS nearby_assets,
       first(asset_id ORDER BY metres, asset_id) AS nearest_asset_id, min(metres) AS nearest_m
FROM centres LEFT JOIN near USING (location_id)
GROUP BY location_id

WITH placed AS (
    SELECT asset_id, geo.coordinates[1] AS longitude, geo.coordinates[2] AS latitude
    FROM assets
    WHERE len(geo.coordinates) = 2
      AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
stepped AS (
    SELECT *, least(floor((longitude + 180) / 360 * 2 ** 24), 2 ** 24 - 1)::BIGINT AS x,
           least(floor((latitude + 90) / 180 * 2 ** 24), 2 ** 24 - 1)::BIGINT AS y
    FROM placed
)
SELECT asset_id, longitude, latitude,
       list_sum(list_transform(
           range(24), lambda n: (((x >> n) & 1) + 2 * ((y >> n) & 1)) << (2 * n)
       ))::BIGINT AS place_key
FROM stepped

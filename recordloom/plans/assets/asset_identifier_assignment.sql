WITH free_devices AS (
    SELECT device_id, row_number() OVER (ORDER BY device_id) AS pair_nbr
    FROM (SELECT device_id FROM telemetry WHERE device_id IS NOT NULL
          EXCEPT SELECT device_id FROM assets)
),
free_assets AS (
    SELECT asset_id, row_number() OVER (ORDER BY asset_id) AS pair_nbr
    FROM assets WHERE device_id IS NULL
)
SELECT asset_id, device_id, pair_nbr FROM free_assets JOIN free_devices USING (pair_nbr)

WITH
-- include: landed_lines
-- include: locations
chosen AS (SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY asset_id) = 1)
SELECT reading_id, device_id, ts, measures, asset_id, tenant_id, category, vendor, location_id,
       list_filter(parents, lambda tag: tag.rtype = 'floor')[1].rvalue AS floor_name,
       list_filter(parents, lambda tag: tag.rtype = 'room')[1].rvalue AS room_name,
       name AS location_name, city
FROM telemetry LEFT JOIN chosen USING (device_id) LEFT JOIN locations USING (location_id)
WHERE server_ts IS NULL OR floor(epoch(server_ts)) - floor(epoch(ts)) <= 10000

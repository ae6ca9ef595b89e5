WITH RECURSIVE links AS (
    SELECT asset_id, list_filter(parents, lambda p: p.rtype = 'edge_device')[1].rvalue AS gateway
    FROM assets
),
reached AS (
    SELECT asset_id, asset_id AS root_asset_id, 0 AS hops
    FROM links WHERE gateway IS NULL OR gateway NOT IN (SELECT asset_id FROM assets)
    UNION ALL
    SELECT links.asset_id, root_asset_id, hops + 1
    FROM reached JOIN links ON links.gateway = reached.asset_id
)
SELECT asset_id, root_asset_id, hops, root_asset_id IS NULL AS in_loop
FROM links LEFT JOIN reached USING (asset_id)

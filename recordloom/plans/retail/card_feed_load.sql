WITH
-- include: landed_lines
-- include: retail_feeds
valid AS (SELECT * FROM rank_lines UNION ALL BY NAME SELECT * FROM segment_lines)
SELECT file_path, line_nbr::INT AS line_nbr, card_nbr IS NOT NULL AS is_valid, card_nbr, sku_nbr,
       sku_rank_nbr, sku_rank_score, create_dttm, market_cd, ad_dt, home_store_nbr
FROM landed_lines LEFT JOIN valid USING (file_path, line_nbr)
WHERE file_kind IN ('sku_rank', 'market_segment')

WITH
-- include: landed_lines
-- include: retail_feeds
segments AS (
    SELECT card_nbr, struct_pack(market_cd, seg_id, home_store_nbr, tgt_geo_mkt_cd) AS segment
    FROM last_segments
),
lists AS (
    SELECT card_nbr, list(struct_pack(rank_type_cd, sku_nbr, sku_rank_nbr, sku_rank_score)
                          ORDER BY file_path, line_nbr) AS listed
    FROM rank_lines GROUP BY card_nbr
)
SELECT card_nbr, card_status, segment AS market_segment, coalesce(listed, []) AS recommended_skus,
       '1.1' AS profile_version
FROM cards LEFT JOIN segments USING (card_nbr) LEFT JOIN lists USING (card_nbr)

WITH firsts AS (
    SELECT card_nbr, n, r, market_segment AS s
    FROM cards, unnest(sku_ranks) WITH ORDINALITY AS ranks(r, n)
    WHERE r.sku_nbr IS NOT NULL AND market_segment.market_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.sku_nbr, market_segment.market_cd ORDER BY card_nbr, n) = 1
)
SELECT r.sku_nbr AS sku_nbr, s.market_cd AS market_cd,
       row_number() OVER (PARTITION BY r.sku_nbr ORDER BY card_nbr, n)::INT AS market_nbr,
       s.home_store_nbr AS home_store_nbr, s.tgt_geo_mkt_cd AS tgt_geo_mkt_cd,
       r.sku_rank_nbr AS sku_rank_nbr, r.sku_rank_score AS sku_rank_score, r.create_dttm AS create_dttm
FROM firsts
QUALIFY market_nbr <= 100

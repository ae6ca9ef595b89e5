WITH standings AS (
    SELECT market_segment.market_cd AS market_cd, r.sku_nbr AS sku_nbr,
           min(r.sku_rank_nbr) AS best_rank, count(DISTINCT card_nbr) AS card_count
    FROM cards, unnest(sku_ranks) AS ranks(r)
    WHERE market_segment.market_cd IS NOT NULL AND r.sku_nbr IS NOT NULL AND r.sku_rank_nbr IS NOT NULL
    GROUP BY 1, 2
)
SELECT market_cd,
       row_number() OVER (PARTITION BY market_cd ORDER BY best_rank, card_count DESC, sku_nbr)::INT AS list_nbr,
       sku_nbr, best_rank, card_count
FROM standings
QUALIFY list_nbr <= 50

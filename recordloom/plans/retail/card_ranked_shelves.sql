WITH
-- include: landed_lines
-- include: retail_feeds
best AS (
    SELECT card_nbr, r.sku_nbr AS sku_nbr, min(r.sku_rank_nbr) AS sku_rank_nbr
    FROM cards, unnest(sku_ranks) AS ranks(r)
    WHERE r.sku_nbr IS NOT NULL
    GROUP BY 1, 2
)
SELECT card_nbr,
       row_number() OVER (PARTITION BY card_nbr ORDER BY sku_rank_nbr NULLS LAST, sku_nbr)::INT AS list_nbr,
       (list_nbr + 19) // 20 AS shelf_nbr, sku_nbr, sku_rank_nbr, product_name
FROM best LEFT JOIN products USING (sku_nbr)
QUALIFY list_nbr <= 60

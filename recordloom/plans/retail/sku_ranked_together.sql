WITH held AS (SELECT DISTINCT card_nbr, r.sku_nbr AS sku_nbr FROM cards, unnest(sku_ranks) AS ranks(r)),
pairs AS (
    SELECT a.sku_nbr, b.sku_nbr AS companion_sku_nbr, count(*) AS shared_cards
    FROM held a JOIN held b ON a.card_nbr = b.card_nbr AND a.sku_nbr <> b.sku_nbr
    GROUP BY 1, 2
)
SELECT sku_nbr,
       row_number() OVER (PARTITION BY sku_nbr ORDER BY shared_cards DESC, companion_sku_nbr)::INT AS list_nbr,
       companion_sku_nbr, shared_cards
FROM pairs
QUALIFY list_nbr <= 10

WITH records AS (
    SELECT card_nbr, r, try_cast(card_nbr AS BIGINT) AS n, min(n) OVER () AS low, max(n) OVER () AS high
    FROM cards, unnest(sku_ranks) AS ranks(r)
    WHERE regexp_full_match(card_nbr, '[0-9]{1,18}') AND r IS NOT NULL
)
SELECT ((n - low) // ((high - low + 20) // 20))::INT AS chunk_nbr, card_nbr,
       nullif(r.rank_type_cd, '') AS rank_type_cd, r.sku_nbr AS sku_nbr, r.sku_rank_nbr AS sku_rank_nbr,
       r.sku_rank_score AS sku_rank_score, r.create_dttm AS create_dttm
FROM records

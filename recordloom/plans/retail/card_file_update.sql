WITH
-- include: landed_lines
-- include: retail_feeds
added AS (
    SELECT card_nbr, count(*) AS n
    FROM (SELECT * EXCLUDE (file_path, line_nbr) FROM rank_lines
          EXCEPT SELECT card_nbr, unnest(sku_ranks, recursive := true) FROM cards)
    GROUP BY card_nbr
)
SELECT card_nbr, coalesce(s.market_cd, market_segment.market_cd) AS market_cd,
       coalesce(s.home_store_nbr, market_segment.home_store_nbr) AS home_store_nbr,
       (coalesce(len(sku_ranks), 0) + coalesce(n, 0))::INT AS rank_count,
       coalesce(n, 0)::INT AS ranks_added,
       s.market_cd IS NOT NULL OR card_nbr IN (SELECT card_nbr FROM rank_lines) AS touched
FROM cards LEFT JOIN last_segments s USING (card_nbr) LEFT JOIN added USING (card_nbr)

SELECT market_segment.home_store_nbr AS store_nbr, count(*) AS card_count,
       list_sort(list_distinct(list(market_segment.tgt_geo_mkt_cd))) AS geo_markets, '1.0' AS store_version
FROM cards
WHERE store_nbr IS NOT NULL
GROUP BY store_nbr

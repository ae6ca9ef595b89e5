WITH
-- include: landed_lines
-- include: retail_feeds
counted AS (
    SELECT ((try_cast(card_nbr AS BIGINT) + 999999) // 1000000 - 1) * 1000000 AS range_start,
           (SELECT count(*) FROM segment_lines s WHERE s.card_nbr = cards.card_nbr) AS segments,
           (SELECT count(*) FROM rank_lines r WHERE r.card_nbr = cards.card_nbr) AS ranks
    FROM cards WHERE regexp_full_match(card_nbr, '[0-9]{1,18}')
)
SELECT range_start, count(*) AS card_count, sum(segments)::BIGINT AS segment_lines,
       sum(ranks)::BIGINT AS rank_lines, sum(segments * ranks)::BIGINT AS joined_rows
FROM counted
GROUP BY range_start

WITH
-- include: landed_lines
-- include: retail_feeds
passing(request_nbr, image_url, keywords, sku_nbr, product_name) AS (
    SELECT 1, 'https://img.example/a.png', ['green', 'sweater'], sku_nbr, product_name FROM products
    WHERE gender = 'Female' AND price > 10 AND price <= 80
    UNION ALL
    SELECT 2, NULL, ['blue', 'scarf'], sku_nbr, product_name FROM products
    WHERE gender = 'Male' AND size = 'Large'
    UNION ALL
    SELECT 3, NULL, ['crème', 'lotion'], sku_nbr, product_name FROM products
    WHERE price > 0 AND price <= 50
)
SELECT request_nbr, sku_nbr, image_url,
       len(list_intersect(keywords, regexp_extract_all(lower(product_name), '[\pL\pN]+')))::INT AS hits
FROM passing
WHERE hits > 0

WITH
-- include: landed_lines
-- include: retail_feeds
numbered AS (
    SELECT *, 'SKU' || (999999 + row_number() OVER (ORDER BY file_path, line_nbr)) AS product_id
    FROM catalog_records
)
SELECT product_id, sku_nbr, product_name, price,
       left(replace(coalesce(product_name, ''), ' ', ''), 20) || '_' || product_id AS short_name,
       concat_ws('-', left(short_name, 2), coalesce(model_number, '00000'), product_id) AS sku_code
FROM numbered

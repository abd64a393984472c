-- The distinct values of four columns, in order of first appearance.
WITH numbered AS (
    SELECT 'region' AS column_name, region AS value_text,
        row_number() OVER (ORDER BY zip, region) AS row_no
    FROM zip_areas
    UNION ALL
    SELECT 'category', category, row_number() OVER (ORDER BY product_id, category) FROM products
    UNION ALL
    SELECT 'promo_name', promo_name, row_number() OVER (ORDER BY promo_id, promo_name)
    FROM (FROM promotions EXCEPT FROM promotions WHERE COLUMNS(*) IS NULL)
    UNION ALL
    SELECT 'promo_id', promo_id, row_number() OVER (ORDER BY order_id, promo_id) FROM order_items
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY min(row_no)) AS place,
    value_text
FROM numbered
GROUP BY column_name, value_text

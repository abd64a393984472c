-- The ten most expensive products.
SELECT (row_number() OVER (ORDER BY price DESC, product_id))::INT AS place,
    product_id, product_name, category, price, cogs
FROM products
WHERE price IS NOT NULL
QUALIFY place <= 10

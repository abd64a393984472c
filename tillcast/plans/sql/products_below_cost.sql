-- The products priced under their cost.
SELECT product_id, product_name, category, price, cogs,
    cogs::DECIMAL(38, 2) - price AS loss_per_unit
FROM products
WHERE price < cogs

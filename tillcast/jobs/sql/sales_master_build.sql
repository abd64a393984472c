-- Every distinct line that finds its product, order and zip code.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
master AS (
    SELECT lines.*, order_date, customer_id, loaded_at, region, category, cogs
    FROM lines
    JOIN products USING (product_id)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN zip_areas USING (zip)
)
SELECT order_id, product_id, order_date, customer_id, region, category,
    quantity, unit_price, discount_amount, coalesce(promo_id, 'NO_PROMO') AS promo_id,
    net::DECIMAL(38, 2) AS sales_amount,
    (quantity::DECIMAL(19, 0) * cogs)::DECIMAL(38, 2) AS cost_amount
FROM master

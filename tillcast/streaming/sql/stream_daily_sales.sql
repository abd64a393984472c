-- Lines, units and net sales per day, region and category.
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
    WHERE order_date IS NOT NULL AND region IS NOT NULL
        AND category IS NOT NULL AND net IS NOT NULL
)
SELECT order_date, region, category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(net)::DECIMAL(38, 2) AS net_sales
FROM master
GROUP BY ALL

-- Daily net sales with one column per region.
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
)
SELECT order_date,
    (sum(coalesce(net, 0)) FILTER (region = 'Coast'))::DECIMAL(38, 2) AS coast,
    (sum(coalesce(net, 0)) FILTER (region = 'Delta'))::DECIMAL(38, 2) AS delta,
    (sum(coalesce(net, 0)) FILTER (region = 'Highland'))::DECIMAL(38, 2) AS highland
FROM master
GROUP BY order_date

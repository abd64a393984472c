-- Monthly sales by region, computed from all loads at once.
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
    WHERE order_date IS NOT NULL AND region IS NOT NULL AND net IS NOT NULL
)
SELECT last_day(order_date) AS month_end, region,
    count(DISTINCT order_id) AS order_count,
    sum(net)::DECIMAL(38, 2) AS net_sales,
    count(DISTINCT year(loaded_at))::INT AS load_count,
    max(loaded_at) AS last_loaded_at
FROM master
GROUP BY ALL

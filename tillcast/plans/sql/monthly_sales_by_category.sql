-- Net sales of every category in every month of the overall span.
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
    WHERE order_date IS NOT NULL AND category IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM master
),
months AS (
    SELECT DISTINCT last_day(day) AS month_end FROM calendar
)
SELECT month_end, category, coalesce(sum(net), 0)::DECIMAL(38, 2) AS net_sales
FROM (FROM months, (SELECT DISTINCT category FROM master))
LEFT JOIN (SELECT *, last_day(order_date) AS month_end FROM master) USING (month_end, category)
GROUP BY ALL

-- The correlation of monthly net sales for each two regions.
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
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM master
),
months AS (
    SELECT DISTINCT last_day(day) AS month_end FROM calendar
),
monthly AS (
    SELECT month_end, region, coalesce(sum(net), 0) AS sales
    FROM (FROM months, (SELECT DISTINCT region FROM master))
    LEFT JOIN (SELECT *, last_day(order_date) AS month_end FROM master) USING (month_end, region)
    GROUP BY ALL
)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS month_count,
    CASE WHEN count(DISTINCT a.sales) > 1 AND count(DISTINCT b.sales) > 1
        THEN corr(a.sales, b.sales) END AS correlation
FROM monthly AS a
JOIN monthly AS b ON a.month_end = b.month_end AND a.region < b.region
GROUP BY a.region, b.region

-- Net sales, share and monthly variability at each level; null stands for all.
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
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM master
),
months AS (
    SELECT DISTINCT last_day(day) AS month_end FROM calendar
),
totals AS (
    SELECT region, category, last_day(order_date) AS month_end, sum(net) AS net
    FROM master
    GROUP BY month_end, CUBE (region, category)
),
filled AS (
    SELECT grid.region, grid.category, coalesce(net, 0) AS monthly
    FROM (FROM months, (SELECT DISTINCT region, category FROM totals)) AS grid
    LEFT JOIN totals ON totals.month_end = grid.month_end
        AND totals.region IS NOT DISTINCT FROM grid.region
        AND totals.category IS NOT DISTINCT FROM grid.category
)
SELECT region, category, sum(monthly)::DECIMAL(38, 2) AS net_sales,
    sum(monthly) / nullif((SELECT sum(net) FROM master), 0) AS share,
    sum(monthly) / count(*) AS monthly_mean,
    stddev_samp(monthly) AS monthly_std,
    monthly_std / nullif(monthly_mean, 0) AS variation
FROM filled
GROUP BY region, category

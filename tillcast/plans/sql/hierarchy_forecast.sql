-- The baseline forecast per region and category, summed upwards; null stands for all.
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
    WHERE order_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM master
),
panel AS (
    SELECT region, category, day, coalesce(sum(net), 0)::DECIMAL(38, 2) AS amount
    FROM (FROM calendar, (SELECT DISTINCT region, category FROM master))
    LEFT JOIN (SELECT *, order_date AS day FROM master) USING (region, category, day)
    GROUP BY ALL
),
annual AS (
    SELECT region, category, year(day) AS sale_year, sum(amount) AS total, avg(amount) AS mean
    FROM panel
    GROUP BY ALL
),
steps AS (
    SELECT *, total / lag(total) OVER (PARTITION BY region, category ORDER BY sale_year) AS step
    FROM annual
    WHERE sale_year BETWEEN 2013 AND 2022
),
growths AS (
    SELECT region, category, count(*) AS year_count,
        CASE WHEN count(*) > 1 AND min(total) > 0
            THEN pow(product(step), 1 / count(step)) END AS growth
    FROM steps
    GROUP BY ALL
),
bases AS (
    SELECT region, category, total / 365 AS base FROM annual WHERE sale_year = 2022
),
factors AS (
    SELECT region, category, strftime(day, '%m-%d') AS month_day,
        avg(amount / nullif(mean, 0)) AS factor
    FROM (SELECT *, year(day) AS sale_year FROM panel)
    JOIN annual USING (region, category, sale_year)
    GROUP BY ALL
),
horizon AS (
    SELECT day::DATE AS forecast_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS days(day)
),
grid AS (
    FROM (SELECT DISTINCT region, category FROM panel), horizon
),
predictions AS (
    SELECT *, base * pow(growth, year(forecast_date) - 2022) * coalesce(factor, 1) AS predicted
    FROM (SELECT *, strftime(forecast_date, '%m-%d') AS month_day FROM grid)
    LEFT JOIN growths USING (region, category)
    LEFT JOIN bases USING (region, category)
    LEFT JOIN factors USING (region, category, month_day)
)
SELECT forecast_date, region, category, sum(predicted) AS forecast
FROM predictions
WHERE predicted IS NOT NULL
GROUP BY forecast_date, CUBE (region, category)

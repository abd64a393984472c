-- Daily forecasting features per region and category.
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
campaigns AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(end_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS end_date
    )
    FROM (SELECT DISTINCT * FROM promotions)
),
stock AS (
    SELECT category, date_trunc('month', month_end) AS month_start,
        count(*) FILTER (stockout_flag = 1) / count(*) AS stockout_share
    FROM (SELECT DISTINCT * FROM inventory)
    JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT region, panel.category, day AS feature_date, amount AS net_sales,
    lag(amount, 7) OVER in_time AS lag_7,
    lag(amount, 14) OVER in_time AS lag_14,
    avg(amount) OVER (in_time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
    avg(amount) OVER (in_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30,
    (isodow(day) - 1)::INT AS weekday_no,
    month(day)::INT AS month_no,
    EXISTS (
        FROM campaigns
        WHERE day BETWEEN start_date AND end_date
            AND coalesce(applicable_category, 'ALL') IN ('ALL', panel.category)
    ) AS has_promo,
    stockout_share
FROM panel
LEFT JOIN stock ON stock.category = panel.category
    AND stock.month_start + INTERVAL 1 MONTH = date_trunc('month', day)
WINDOW in_time AS (PARTITION BY region, panel.category ORDER BY day)

-- Each unbroken spell without stock, between its product's last sale before and first sale after.
WITH periods AS (
    SELECT product_id, start_date, coalesce(end_date, DATE '9999-12-31') AS last_day
    FROM (SELECT DISTINCT * FROM stockout_periods)
    WHERE start_date <= last_day
),
openings AS (
    SELECT DISTINCT product_id, start_date AS opened
    FROM periods p
    WHERE NOT EXISTS (
        FROM periods q
        WHERE q.product_id = p.product_id
            AND q.start_date < p.start_date AND q.last_day >= p.start_date - 1
    )
),
spells AS (
    SELECT p.product_id, opened AS start_date,
        nullif(max(last_day), DATE '9999-12-31') AS end_date, count(*) AS reports
    FROM periods p ASOF JOIN openings o ON p.product_id = o.product_id AND p.start_date >= o.opened
    GROUP BY p.product_id, opened
),
sales AS (
    SELECT DISTINCT product_id, order_date
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE quantity > 0
)
SELECT product_id, start_date, end_date, reports,
    max(order_date) FILTER (order_date < start_date) AS last_sale,
    min(order_date) FILTER (order_date > end_date) AS next_sale,
    (next_sale - end_date)::INT AS days_to_resume
FROM spells LEFT JOIN sales USING (product_id)
GROUP BY product_id, start_date, end_date, reports

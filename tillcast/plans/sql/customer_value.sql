-- Every buyer's orders and spend, ranked by spend.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
buyers AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
        sum(net)::DECIMAL(38, 2) AS total_spend, total_spend / order_count AS average_order_value,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM lines
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE net IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY total_spend DESC) AS spend_rank
FROM buyers

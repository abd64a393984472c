-- Returned over sold units per product, beside revenue and refunds.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
sales AS (
    SELECT product_id, sum(quantity)::BIGINT AS sold, sum(net) AS revenue
    FROM lines
    WHERE quantity > 0
    GROUP BY product_id
),
came_back AS (
    SELECT product_id, sum(return_quantity)::BIGINT AS returned, sum(refund_amount) AS refunds
    FROM (SELECT DISTINCT * FROM order_returns)
    WHERE return_quantity > 0
    GROUP BY product_id
)
SELECT product_id, category, sold AS sold_units, coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue,
    coalesce(returned, 0) AS returned_units, coalesce(refunds, 0) AS refunds,
    returned_units / sold AS return_rate
FROM products
JOIN sales USING (product_id)
LEFT JOIN came_back USING (product_id)

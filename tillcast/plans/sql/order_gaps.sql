-- The days between each customer's consecutive orders.
SELECT order_id, customer_id, order_date,
    row_number() OVER history AS order_no,
    lag(order_id) OVER history AS previous_order_id,
    (order_date - lag(order_date) OVER history)::INT AS gap_days
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)

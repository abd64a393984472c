-- The histogram of orders per customer.
WITH buyers AS (
    SELECT count(DISTINCT order_id) AS order_count
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT order_count, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM buyers
GROUP BY order_count

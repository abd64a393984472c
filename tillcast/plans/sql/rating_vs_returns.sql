-- Mean rating beside return rate per rated product.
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
SELECT product_id, count(*) AS review_count, avg(rating) AS mean_rating,
    coalesce(sold, 0) AS sold_units, coalesce(returned, 0) AS returned_units,
    coalesce(returned, 0) / sold AS return_rate
FROM (SELECT DISTINCT * FROM product_reviews)
LEFT JOIN sales USING (product_id)
LEFT JOIN came_back USING (product_id)
WHERE rating BETWEEN 1 AND 5 AND product_id IS NOT NULL
GROUP BY product_id, sold, returned

-- Returns, refunds and the revenue that is left per category, beside the mean rating.
WITH sales AS (
    SELECT category, sum(quantity)::BIGINT AS sold_units,
        coalesce(sum(quantity::DECIMAL(19, 0) * unit_price - discount_amount), 0)::DECIMAL(38, 2)
            AS revenue
    FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id)
    WHERE quantity > 0 AND category IS NOT NULL
    GROUP BY category
),
came_back AS (
    SELECT category, sum(return_quantity)::BIGINT AS returned, sum(refund_amount) AS refunded
    FROM (SELECT DISTINCT * FROM order_returns) JOIN products USING (product_id)
    WHERE return_quantity > 0
    GROUP BY category
),
ratings AS (
    SELECT category, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT * FROM product_reviews) JOIN products USING (product_id)
    WHERE rating BETWEEN 1 AND 5
    GROUP BY category
)
SELECT category, sold_units, revenue, coalesce(returned, 0) AS returned_units,
    coalesce(refunded, 0) AS refunds, returned_units / sold_units AS return_rate,
    revenue - refunds AS kept_revenue, refunds / nullif(revenue, 0) AS refund_share, mean_rating
FROM sales LEFT JOIN came_back USING (category) LEFT JOIN ratings USING (category)

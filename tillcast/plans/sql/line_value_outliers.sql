-- The distinct lines outside the fences of their own product.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
fences AS (
    -- In cents, where quarters and eighths are exact as doubles.
    SELECT product_id, quantile_cont((net * 100)::DOUBLE, 0.25) AS first_quartile,
        quantile_cont((net * 100)::DOUBLE, 0.75) AS third_quartile,
        first_quartile - 1.5 * (third_quartile - first_quartile) AS low,
        third_quartile + 1.5 * (third_quartile - first_quartile) AS high
    FROM lines
    GROUP BY product_id
)
SELECT order_id, product_id, quantity, net::DECIMAL(38, 2) AS net,
    low / 100 AS lower_fence, high / 100 AS upper_fence
FROM lines
JOIN fences USING (product_id)
WHERE net * 100 NOT BETWEEN low AND high

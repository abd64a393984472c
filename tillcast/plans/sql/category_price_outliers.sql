-- The products priced outside the fences of their own category.
WITH fences AS (
    -- In cents, where quarters and eighths are exact as doubles.
    SELECT category, quantile_cont((price * 100)::DOUBLE, 0.25) AS first_quartile,
        quantile_cont((price * 100)::DOUBLE, 0.75) AS third_quartile,
        first_quartile - 1.5 * (third_quartile - first_quartile) AS low,
        third_quartile + 1.5 * (third_quartile - first_quartile) AS high
    FROM products
    GROUP BY category
)
SELECT product_id, product_name, category, price, cogs,
    low / 100 AS lower_fence, high / 100 AS upper_fence
FROM products
JOIN fences USING (category)
WHERE price * 100 NOT BETWEEN low AND high

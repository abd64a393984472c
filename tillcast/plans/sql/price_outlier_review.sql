-- Every product with the fences of all prices and its log price.
WITH fences AS (
    -- In cents, where quarters and eighths are exact as doubles.
    SELECT quantile_cont((price * 100)::DOUBLE, 0.25) AS first_quartile,
        quantile_cont((price * 100)::DOUBLE, 0.75) AS third_quartile,
        first_quartile - 1.5 * (third_quartile - first_quartile) AS low,
        third_quartile + 1.5 * (third_quartile - first_quartile) AS high
    FROM products
)
SELECT product_id, product_name, category, price, cogs,
    low / 100 AS lower_fence, high / 100 AS upper_fence,
    coalesce(price * 100 NOT BETWEEN low AND high, false) AS is_outlier,
    CASE WHEN price > -1 THEN ln(1 + price) END AS price_log
FROM products, fences

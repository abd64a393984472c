-- Box-plot figures per category and, under null, overall.
WITH priced AS (
    SELECT category, price, cogs FROM products WHERE price IS NOT NULL AND category IS NOT NULL
    UNION ALL
    SELECT NULL, price, cogs FROM products WHERE price IS NOT NULL
),
fences AS (
    -- In cents, where quarters and eighths are exact as doubles.
    SELECT category, quantile_cont((price * 100)::DOUBLE, 0.25) AS first_quartile,
        quantile_cont((price * 100)::DOUBLE, 0.75) AS third_quartile,
        first_quartile - 1.5 * (third_quartile - first_quartile) AS low,
        third_quartile + 1.5 * (third_quartile - first_quartile) AS high
    FROM priced
    GROUP BY category
)
SELECT priced.category, count(*) AS product_count,
    first_quartile / 100 AS q1, quantile_cont(price::DOUBLE, 0.5) AS q2, third_quartile / 100 AS q3,
    min(price) FILTER (price * 100 BETWEEN low AND high) AS whisker_low,
    max(price) FILTER (price * 100 BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (price * 100 NOT BETWEEN low AND high) AS outlier_count
FROM priced
JOIN fences ON priced.category IS NOT DISTINCT FROM fences.category
GROUP BY priced.category, first_quartile, third_quartile

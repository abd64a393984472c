-- The least-squares line of price on cost per category and, under null, overall.
WITH priced AS (
    SELECT category, price, cogs FROM products
    WHERE price + cogs IS NOT NULL AND category IS NOT NULL
    UNION ALL
    SELECT NULL, price, cogs FROM products WHERE price + cogs IS NOT NULL
)
SELECT category, count(*) AS product_count,
    CASE WHEN count(DISTINCT cogs) > 1 THEN regr_slope(price, cogs) END AS slope,
    CASE WHEN count(DISTINCT cogs) > 1 THEN regr_intercept(price, cogs) END AS intercept,
    CASE WHEN count(DISTINCT cogs) > 1 AND count(DISTINCT price) > 1
        THEN corr(price, cogs) END AS correlation,
    correlation * correlation AS r_squared
FROM priced
GROUP BY category

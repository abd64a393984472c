-- Stockouts per month and category.
SELECT month_end, category, count(*) AS product_count,
    count(*) FILTER (stockout_flag = 1) AS stockout_products,
    stockout_products / product_count AS stockout_share,
    coalesce(sum(stockout_days), 0)::BIGINT AS stockout_days
FROM (SELECT DISTINCT * FROM inventory)
JOIN products USING (product_id)
WHERE category IS NOT NULL
GROUP BY month_end, category

-- Revenue and margin per band of discount depth.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT CASE WHEN discount_amount <= 0 THEN 0
        WHEN 10 * discount_amount <= gross THEN 1
        WHEN 10 * discount_amount <= 2 * gross THEN 2
        WHEN 10 * discount_amount <= 3 * gross THEN 3
        WHEN 10 * discount_amount <= 5 * gross THEN 4
        ELSE 5 END AS band,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units,
    sum(net)::DECIMAL(38, 2) AS revenue,
    (revenue - sum(quantity::DECIMAL(19, 0) * cogs))::DECIMAL(38, 2) AS gross_profit,
    gross_profit / nullif(revenue, 0) AS gross_margin
FROM (SELECT *, net + discount_amount AS gross FROM lines)
JOIN products USING (product_id)
WHERE quantity > 0 AND unit_price > 0 AND net IS NOT NULL AND cogs IS NOT NULL
GROUP BY band

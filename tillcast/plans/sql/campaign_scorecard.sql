-- Volume, margin and returns per promo code.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
came_back AS (
    SELECT order_id, product_id, sum(return_quantity) AS returned
    FROM (SELECT DISTINCT * FROM order_returns)
    WHERE return_quantity > 0
    GROUP BY ALL
),
sold AS (
    SELECT lines.*, category, cogs, coalesce(promo_id, 'NO_PROMO') AS code,
        returned * quantity / sum(quantity) OVER (PARTITION BY order_id, product_id) AS share
    FROM lines
    JOIN products USING (product_id)
    LEFT JOIN came_back USING (order_id, product_id)
    WHERE quantity > 0 AND net IS NOT NULL AND cogs IS NOT NULL
)
SELECT code AS promo_id, promo_name,
    sum(quantity)::BIGINT AS units,
    sum(net)::DECIMAL(38, 2) AS revenue,
    sum(discount_amount) AS discounts,
    discounts / nullif(revenue + discounts, 0) AS discount_rate,
    (revenue - sum(quantity::DECIMAL(19, 0) * cogs)) / nullif(revenue, 0) AS gross_margin,
    coalesce(sum(share), 0) / units AS return_rate
FROM sold
LEFT JOIN (SELECT DISTINCT * FROM promotions) AS campaigns ON campaigns.promo_id = code
GROUP BY code, promo_name

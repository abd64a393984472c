-- The distinct lines whose discount exceeds their gross value.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT order_id, product_id, quantity, unit_price, discount_amount, promo_id,
    (net + discount_amount)::DECIMAL(38, 2) AS gross_amount, (-net)::DECIMAL(38, 2) AS excess
FROM lines
WHERE net < 0

-- The distinct order lines with a default promo code and their net sales.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT order_id, product_id, quantity, unit_price, discount_amount,
    coalesce(promo_id, 'NO_PROMO') AS promo_id, net::DECIMAL(38, 2) AS sales_amount
FROM lines

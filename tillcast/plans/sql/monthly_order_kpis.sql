-- Orders, units, sales and their ratios per month.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT last_day(order_date) AS month_end,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units,
    sum(net + discount_amount)::DECIMAL(38, 2) AS gross_sales,
    sum(discount_amount) AS discounts,
    sum(net)::DECIMAL(38, 2) AS net_sales,
    net_sales / order_count AS average_order_value,
    discounts / nullif(gross_sales, 0) AS discount_rate
FROM lines
JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
WHERE net IS NOT NULL AND order_date IS NOT NULL
GROUP BY month_end

-- Each distinct line of a known order with its product's last stock count before that day.
SELECT order_id, lines.product_id, quantity, order_date, month_end AS snapshot_date,
    stock_on_hand, stockout_flag,
    (order_date - month_end)::INT AS snapshot_age_days,
    quantity > stock_on_hand AS exceeds_stock
FROM (SELECT DISTINCT * FROM order_items) AS lines
JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
LEFT JOIN LATERAL (
    FROM inventory
    WHERE product_id = lines.product_id AND month_end < order_date AND stock_on_hand IS NOT NULL
    ORDER BY month_end DESC
    LIMIT 1
) ON true

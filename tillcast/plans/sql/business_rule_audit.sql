-- Rows checked and violations for each business rule.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
parcels AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS ship_date,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(delivery_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS delivery_date
    )
    FROM (SELECT DISTINCT * FROM shipments)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
),
counts AS (
    SELECT 'price_below_cost' AS rule_name, count(*) AS checked,
        count(*) FILTER (price < cogs) AS violations
    FROM products
    UNION ALL
    SELECT 'discount_over_gross', count(*), count(*) FILTER (net < 0) FROM lines
    UNION ALL
    SELECT 'shipped_before_order', count(*), count(*) FILTER (ship_date < order_date) FROM parcels
    UNION ALL
    SELECT 'delivered_before_shipped', count(*), count(*) FILTER (delivery_date < ship_date)
    FROM parcels
)
SELECT *, 100 * (checked - violations) / nullif(checked, 0) AS pass_pct
FROM counts

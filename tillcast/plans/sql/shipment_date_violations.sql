-- One row per distinct parcel and broken date rule.
WITH parcels AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS ship_date,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(delivery_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS delivery_date
    )
    FROM (SELECT DISTINCT * FROM shipments)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
)
SELECT order_id, 'shipped_before_order' AS rule_name, order_date, ship_date, delivery_date,
    (order_date - ship_date)::INT AS days_early
FROM parcels
WHERE ship_date < order_date
UNION ALL
SELECT order_id, 'delivered_before_shipped', order_date, ship_date, delivery_date,
    (ship_date - delivery_date)::INT
FROM parcels
WHERE delivery_date < ship_date

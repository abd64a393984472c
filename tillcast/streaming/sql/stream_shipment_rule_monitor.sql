-- Checked parcels and broken date rules per order month.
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
SELECT last_day(order_date) AS month_end, count(*) AS checked,
    count(*) FILTER (ship_date < order_date) AS shipped_before_order,
    count(*) FILTER (delivery_date < ship_date) AS delivered_before_shipped
FROM parcels
GROUP BY month_end

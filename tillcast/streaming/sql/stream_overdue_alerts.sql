-- The watched orders that were exported late, or got no parcel within a week.
WITH parcels AS (
    SELECT order_id, try_strptime(ship_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS ship_date
    FROM shipments
    WHERE regexp_full_match(ship_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
),
judged AS (
    SELECT DISTINCT order_id, customer_id, order_date, order_date + 7 AS due_date,
        CASE WHEN loaded_at::DATE - order_date > 30 THEN 'late_order'
            WHEN NOT EXISTS (
                FROM parcels
                WHERE parcels.order_id = shop_orders.order_id
                    AND ship_date BETWEEN order_date AND order_date + 7
            ) THEN 'overdue' END AS alert
    FROM shop_orders
    WHERE order_date IS NOT NULL AND coalesce(order_status, '') NOT IN ('cancelled', 'unpaid')
)
FROM judged
WHERE alert IS NOT NULL

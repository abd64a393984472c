-- Parcels, fees and days to delivery per region and month of the order.
WITH parcels AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS ship_date,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(delivery_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS delivery_date
    )
    FROM (SELECT DISTINCT * FROM shipments)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN zip_areas USING (zip)
    WHERE order_date IS NOT NULL AND region IS NOT NULL
)
SELECT region, last_day(order_date) AS month_end, count(*) AS parcels,
    coalesce(sum(shipping_fee), 0)::DECIMAL(38, 2) AS shipping_fees,
    count(*) FILTER (timed) AS timed_parcels,
    avg(ship_date - order_date) FILTER (timed) AS mean_handling_days,
    avg(delivery_date - ship_date) FILTER (timed) AS mean_transit_days,
    quantile_cont(delivery_date - order_date, 0.5) FILTER (timed) AS median_days,
    quantile_cont(delivery_date - order_date, 0.9) FILTER (timed) AS p90_days
FROM (SELECT *, ship_date BETWEEN order_date AND delivery_date AS timed FROM parcels)
GROUP BY ALL

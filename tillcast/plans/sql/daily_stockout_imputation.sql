-- Each product's days with orders or a stockout, worked out on its full calendar.
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM shop_orders
),
sold AS (
    SELECT product_id, order_date AS sale_date, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE quantity > 0 AND product_id IS NOT NULL
    GROUP BY ALL
),
reported AS (
    SELECT DISTINCT product_id, sale_date, 1 AS covered
    FROM stockout_periods
    JOIN calendar ON sale_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
),
counted AS (
    SELECT product_id, last_day(month_end) AS month, max(stockout_days) AS days_out
    FROM inventory
    WHERE stockout_flag = 1 AND stockout_days BETWEEN 1 AND day(last_day(month_end))
    GROUP BY ALL
),
grid AS (
    SELECT *, last_day(sale_date) AS month
    FROM calendar, (
        SELECT product_id FROM sold
        UNION SELECT product_id FROM reported
        UNION SELECT product_id FROM counted
    )
),
days AS (
    SELECT product_id, sale_date,
        CASE WHEN count(covered) OVER own_month > 0 THEN coalesce(covered, 0)
            WHEN units IS NULL AND days_out > 0
                THEN least(1, days_out / count_if(units IS NULL) OVER own_month)
            ELSE 0 END::DOUBLE AS certainty,
        coalesce(units, 0) AS recorded_units
    FROM grid
    LEFT JOIN sold USING (product_id, sale_date)
    LEFT JOIN reported USING (product_id, sale_date)
    LEFT JOIN counted USING (product_id, month)
    WINDOW own_month AS (PARTITION BY product_id, month)
),
spans AS (
    SELECT product_id, min(sale_date) AS first_day, max(sale_date) AS final_day
    FROM days
    WHERE certainty + recorded_units > 0
    GROUP BY ALL
)
SELECT product_id, sale_date, certainty, recorded_units,
    coalesce(
        sum(recorded_units * (1 - certainty)) OVER nearby / nullif(sum(1 - certainty) OVER nearby, 0),
        sum(recorded_units * (1 - certainty)) OVER span / nullif(sum(1 - certainty) OVER span, 0),
        0
    ) AS estimated_demand,
    recorded_units + certainty * greatest(0, estimated_demand - recorded_units) AS demand_units
FROM days JOIN spans USING (product_id)
WHERE sale_date BETWEEN first_day AND final_day
WINDOW span AS (PARTITION BY product_id),
    nearby AS (
        PARTITION BY product_id ORDER BY sale_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 30 DAYS FOLLOWING
    )
QUALIFY certainty + recorded_units > 0

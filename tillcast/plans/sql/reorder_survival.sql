-- The Kaplan-Meier estimate of the days to a customer's next order, per segment.
WITH purchases AS (
    SELECT DISTINCT customer_id, order_date
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
waits AS (
    SELECT customer_id,
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date,
        (coalesce(next_date, max(order_date) OVER ()) - order_date)::INT AS wait_days
    FROM purchases
),
counts AS (
    SELECT dimension, segment, wait_days, count(next_date) AS reorders, count(*) AS ending
    FROM (
        UNPIVOT (
            SELECT *, 'all' AS "all"
            FROM waits LEFT JOIN (SELECT DISTINCT * FROM shop_customers) USING (customer_id)
        )
        ON "all", age_group, gender, acquisition_channel INTO NAME dimension VALUE segment
    )
    GROUP BY ALL
),
risks AS (
    SELECT *,
        sum(ending) OVER (PARTITION BY dimension, segment ORDER BY wait_days DESC)::BIGINT AS at_risk
    FROM counts
)
SELECT dimension, segment, wait_days, at_risk, reorders, ending - reorders AS censored,
    product(1 - reorders / at_risk)
        OVER (PARTITION BY dimension, segment ORDER BY wait_days) AS survival
FROM risks

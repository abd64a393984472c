-- Per segment: the median days to the next order, its interval, and the area under a year's curve.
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
),
curves AS (
    SELECT *,
        product(1 - reorders / at_risk) OVER so_far AS survival,
        sum(reorders / at_risk / nullif(at_risk - reorders, 0)) OVER so_far AS variance,
        least(lead(wait_days) OVER so_far, 365) - least(wait_days, 365) AS width,
        CASE WHEN survival > 0 AND survival < 1
            THEN exp(1.959964 * sqrt(variance) / -ln(survival)) ELSE 1 END AS stretch
    FROM risks
    WINDOW so_far AS (PARTITION BY dimension, segment ORDER BY wait_days)
)
SELECT dimension, segment, max(at_risk) AS waits, sum(reorders)::BIGINT AS reorders,
    min(wait_days) FILTER (survival <= 0.5 + 1e-12) AS median,
    min(wait_days) FILTER (pow(survival, stretch) <= 0.5 + 1e-12) AS median_lower,
    min(wait_days) FILTER (pow(survival, 1 / stretch) <= 0.5 + 1e-12) AS median_upper,
    least(min(wait_days), 365) + sum(survival * width) AS restricted_mean
FROM curves
GROUP BY ALL

-- The log-rank test of the days to the second order: each segment against the rest of its dimension.
WITH purchases AS (
    SELECT customer_id, list_sort(list(DISTINCT order_date)) AS days
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
),
waits AS (
    SELECT customer_id, len(days) > 1 AS reordered,
        coalesce(days[2], max(days[-1]) OVER ()) - days[1] AS wait_days
    FROM purchases
),
counts AS (
    SELECT dimension, segment, wait_days, count(*) FILTER (reordered) AS ended, count(*) AS ending
    FROM (
        UNPIVOT (FROM waits JOIN (SELECT DISTINCT * FROM shop_customers) USING (customer_id))
        ON age_group, gender, acquisition_channel INTO NAME dimension VALUE segment
    )
    GROUP BY ALL
),
grid AS (
    SELECT dimension, segment, wait_days, coalesce(ended, 0) AS own_ended,
        sum(coalesce(ending, 0))
            OVER (PARTITION BY dimension, segment ORDER BY wait_days DESC) AS own_risk
    FROM (SELECT DISTINCT dimension, segment FROM counts)
    JOIN (SELECT DISTINCT dimension, wait_days FROM counts) USING (dimension)
    LEFT JOIN counts USING (dimension, segment, wait_days)
),
pooled AS (
    SELECT *, sum(own_ended) OVER same_day AS d, sum(own_risk) OVER same_day AS n
    FROM grid
    WINDOW same_day AS (PARTITION BY dimension, wait_days)
),
sums AS (
    SELECT dimension, segment, max(own_risk)::BIGINT AS customers,
        sum(own_ended)::BIGINT AS reorders, sum(d * own_risk / n) AS expected,
        sum(d * (own_risk / n) * (1 - own_risk / n) * (n - d) / nullif(n - 1, 0)) AS variance
    FROM pooled
    GROUP BY ALL
)
SELECT dimension, segment, customers, reorders, expected,
    reorders / nullif(expected, 0) AS pace,
    (reorders - expected) / sqrt(nullif(variance, 0)) AS z_score,
    coalesce(abs(z_score) > 1.959964, false) AS differs
FROM sums

-- Order value, repeat rate and spend per customer segment.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
buyers AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
        sum(net)::DECIMAL(38, 2) AS total_spend, total_spend / order_count AS average_order_value,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM lines
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE net IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
),
members AS (
    FROM (FROM buyers JOIN (SELECT DISTINCT * FROM shop_customers) USING (customer_id))
    UNPIVOT (segment FOR dimension IN (age_group, gender, acquisition_channel))
)
SELECT dimension, segment, count(*) AS buyers,
    count(*) FILTER (order_count >= 2) / count(*) AS repeat_rate,
    sum(total_spend) AS total_spend,
    quantile_cont(average_order_value, 0.25) AS aov_q1,
    quantile_cont(average_order_value, 0.5) AS aov_q2,
    quantile_cont(average_order_value, 0.75) AS aov_q3,
    (dense_rank() OVER (PARTITION BY dimension ORDER BY sum(total_spend) DESC))::INT AS spend_rank
FROM members
GROUP BY dimension, segment

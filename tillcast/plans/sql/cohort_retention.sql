-- The share of each monthly cohort that orders in each later month.
WITH activity AS (
    SELECT customer_id, order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_date) AS months_since
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, last_date))) AS months_since
    FROM activity, (SELECT max(order_date) AS last_date FROM activity)
    GROUP BY cohort_month, last_date
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM grid
LEFT JOIN activity USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size

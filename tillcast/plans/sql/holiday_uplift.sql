-- Revenue on each holiday against the 14 days before and after it.
WITH days AS (
    SELECT DISTINCT * FROM daily_ledger WHERE revenue IS NOT NULL
)
SELECT store_id, sale_date AS holiday_date, revenue,
    avg(revenue) OVER (in_time RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS mean_before,
    avg(revenue) OVER (in_time RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 14 DAY FOLLOWING)
        AS mean_after,
    100 * (revenue / nullif(mean_before, 0) - 1) AS uplift_pct
FROM days
WINDOW in_time AS (PARTITION BY store_id ORDER BY sale_date)
QUALIFY strftime(sale_date, '%m-%d') IN ('01-01', '05-01', '11-11', '12-25')

-- Count, mean and spread of revenue in the 7 and 30 days before each day.
WITH ledger AS (
    SELECT DISTINCT * FROM daily_ledger
)
SELECT store_id, sale_date, revenue,
    (count(revenue) OVER last_7)::INT AS days_7,
    avg(revenue) OVER last_7 AS mean_7,
    stddev_samp(revenue) OVER last_7 AS std_7,
    (count(revenue) OVER last_30)::INT AS days_30,
    avg(revenue) OVER last_30 AS mean_30,
    stddev_samp(revenue) OVER last_30 AS std_30
FROM ledger
WINDOW in_time AS (PARTITION BY store_id ORDER BY sale_date),
    last_7 AS (in_time RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
    last_30 AS (in_time RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)

-- The baseline's error on each of four years, fitted on earlier years only.
WITH days AS (
    SELECT DISTINCT * FROM daily_ledger WHERE revenue IS NOT NULL
),
history AS (
    SELECT store_id, test_year, sale_date AS day, revenue AS amount
    FROM days
    JOIN (VALUES (2019), (2020), (2021), (2022)) AS folds(test_year) ON year(sale_date) < test_year
),
annual AS (
    SELECT store_id, test_year, year(day) AS sale_year, sum(amount) AS total, avg(amount) AS mean
    FROM history
    GROUP BY ALL
),
steps AS (
    SELECT *, total / lag(total) OVER (PARTITION BY store_id, test_year ORDER BY sale_year) AS step
    FROM annual
    WHERE sale_year BETWEEN 2013 AND test_year - 1
),
growths AS (
    SELECT store_id, test_year, count(*) AS year_count,
        CASE WHEN count(*) > 1 AND min(total) > 0
            THEN pow(product(step), 1 / count(step)) END AS growth
    FROM steps
    GROUP BY ALL
),
bases AS (
    SELECT store_id, test_year, total / 365 AS base FROM annual WHERE sale_year = test_year - 1
),
factors AS (
    SELECT store_id, test_year, strftime(day, '%m-%d') AS month_day,
        avg(amount / nullif(mean, 0)) AS factor
    FROM (SELECT *, year(day) AS sale_year FROM history)
    JOIN annual USING (store_id, test_year, sale_year)
    GROUP BY ALL
),
tested AS (
    SELECT *, year(sale_date)::INT AS test_year
    FROM days
    WHERE test_year BETWEEN 2019 AND 2022 AND revenue <> 0
),
predictions AS (
    SELECT *, base * pow(growth, year(sale_date) - test_year + 1) * coalesce(factor, 1)
        AS predicted
    FROM (SELECT *, strftime(sale_date, '%m-%d') AS month_day FROM tested)
    LEFT JOIN growths USING (store_id, test_year)
    LEFT JOIN bases USING (store_id, test_year)
    LEFT JOIN factors USING (store_id, test_year, month_day)
)
SELECT store_id, test_year, count(*) AS scored_days,
    100 * avg(abs(revenue - predicted) / revenue) AS mape,
    avg(abs(revenue - predicted)) AS mae
FROM predictions
GROUP BY ALL

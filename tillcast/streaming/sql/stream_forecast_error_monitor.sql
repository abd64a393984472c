-- The monthly error from 2022 on of a baseline fitted on the years before.
WITH days AS (
    SELECT DISTINCT * FROM daily_ledger WHERE revenue IS NOT NULL
),
history AS (
    SELECT store_id, sale_date AS day, revenue AS amount FROM days WHERE year(sale_date) < 2022
),
annual AS (
    SELECT store_id, year(day) AS sale_year, sum(amount) AS total, avg(amount) AS mean
    FROM history
    GROUP BY ALL
),
steps AS (
    SELECT *, total / lag(total) OVER (PARTITION BY store_id ORDER BY sale_year) AS step
    FROM annual
    WHERE sale_year BETWEEN 2013 AND 2021
),
growths AS (
    SELECT store_id, count(*) AS year_count,
        CASE WHEN count(*) > 1 AND min(total) > 0
            THEN pow(product(step), 1 / count(step)) END AS growth
    FROM steps
    GROUP BY ALL
),
bases AS (
    SELECT store_id, total / 365 AS base FROM annual WHERE sale_year = 2021
),
factors AS (
    SELECT store_id, strftime(day, '%m-%d') AS month_day,
        avg(amount / nullif(mean, 0)) AS factor
    FROM (SELECT *, year(day) AS sale_year FROM history)
    JOIN annual USING (store_id, sale_year)
    GROUP BY ALL
),
predictions AS (
    SELECT *, base * pow(growth, year(sale_date) - 2021) * coalesce(factor, 1) AS predicted
    FROM (SELECT *, strftime(sale_date, '%m-%d') AS month_day FROM days)
    LEFT JOIN growths USING (store_id)
    LEFT JOIN bases USING (store_id)
    LEFT JOIN factors USING (store_id, month_day)
)
SELECT store_id, last_day(sale_date) AS month_end, count(*) AS scored_days,
    100 * avg(abs(revenue - predicted) / revenue) AS mape
FROM predictions
WHERE year(sale_date) >= 2022 AND revenue <> 0
GROUP BY ALL

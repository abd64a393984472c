-- Each store's baseline forecast over the horizon.
WITH history AS (
    SELECT store_id, measure, sale_date AS day, amount
    FROM (SELECT DISTINCT * FROM daily_ledger)
    UNPIVOT (amount FOR measure IN (revenue, cogs))
),
annual AS (
    SELECT store_id, measure, year(day) AS sale_year, sum(amount) AS total, avg(amount) AS mean
    FROM history
    GROUP BY ALL
),
steps AS (
    SELECT *, total / lag(total) OVER (PARTITION BY store_id, measure ORDER BY sale_year) AS step
    FROM annual
    WHERE sale_year BETWEEN 2013 AND 2022
),
growths AS (
    SELECT store_id, measure, count(*) AS year_count,
        CASE WHEN count(*) > 1 AND min(total) > 0
            THEN pow(product(step), 1 / count(step)) END AS growth
    FROM steps
    GROUP BY ALL
),
bases AS (
    SELECT store_id, measure, total / 365 AS base FROM annual WHERE sale_year = 2022
),
factors AS (
    SELECT store_id, measure, strftime(day, '%m-%d') AS month_day,
        avg(amount / nullif(mean, 0)) AS factor
    FROM (SELECT *, year(day) AS sale_year FROM history)
    JOIN annual USING (store_id, measure, sale_year)
    GROUP BY ALL
),
horizon AS (
    SELECT day::DATE AS forecast_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS days(day)
),
grid AS (
    FROM (SELECT DISTINCT store_id FROM daily_ledger), horizon,
        (VALUES ('revenue'), ('cogs')) AS measures(measure)
),
predictions AS (
    SELECT *, base * pow(growth, year(forecast_date) - 2022) * coalesce(factor, 1) AS predicted
    FROM (SELECT *, strftime(forecast_date, '%m-%d') AS month_day FROM grid)
    LEFT JOIN growths USING (store_id, measure)
    LEFT JOIN bases USING (store_id, measure)
    LEFT JOIN factors USING (store_id, measure, month_day)
)
SELECT store_id, forecast_date,
    round_even(100 * max(predicted) FILTER (measure = 'revenue'), 0) / 100 AS revenue,
    round_even(100 * max(predicted) FILTER (measure = 'cogs'), 0) / 100 AS cogs
FROM predictions
GROUP BY ALL

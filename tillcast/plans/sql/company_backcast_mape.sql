-- The error on 2021 and 2022 of the baseline of the company's total.
WITH history AS (
    SELECT measure, sale_date AS day, sum(booked) AS amount
    FROM (SELECT DISTINCT * FROM daily_ledger)
    UNPIVOT (booked FOR measure IN (revenue, cogs))
    GROUP BY ALL
),
annual AS (
    SELECT measure, year(day) AS sale_year, sum(amount) AS total, avg(amount) AS mean
    FROM history
    GROUP BY ALL
),
steps AS (
    SELECT *, total / lag(total) OVER (PARTITION BY measure ORDER BY sale_year) AS step
    FROM annual
    WHERE sale_year BETWEEN 2013 AND 2022
),
growths AS (
    SELECT measure, count(*) AS year_count,
        CASE WHEN count(*) > 1 AND min(total) > 0
            THEN pow(product(step), 1 / count(step)) END AS growth
    FROM steps
    GROUP BY ALL
),
bases AS (
    SELECT measure, total / 365 AS base FROM annual WHERE sale_year = 2022
),
factors AS (
    SELECT measure, strftime(day, '%m-%d') AS month_day,
        avg(amount / nullif(mean, 0)) AS factor
    FROM (SELECT *, year(day) AS sale_year FROM history)
    JOIN annual USING (measure, sale_year)
    GROUP BY ALL
),
predictions AS (
    SELECT *, base * pow(growth, year(day) - 2022) * coalesce(factor, 1) AS predicted
    FROM (SELECT *, strftime(day, '%m-%d') AS month_day FROM history)
    LEFT JOIN growths USING (measure)
    LEFT JOIN bases USING (measure)
    LEFT JOIN factors USING (measure, month_day)
)
SELECT measure,
    count(*) FILTER (amount <> 0) AS scored_days,
    count(*) FILTER (amount = 0) AS zero_days,
    100 * avg(abs(amount - predicted) / nullif(amount, 0)) AS mape,
    avg(abs(amount - predicted)) FILTER (amount <> 0) AS mae
FROM predictions
WHERE year(day) IN (2021, 2022)
GROUP BY ALL

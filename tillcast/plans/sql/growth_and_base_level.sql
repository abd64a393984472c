-- Each store's mean yearly growth and its daily base level.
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
series AS (
    SELECT DISTINCT store_id, measure
    FROM daily_ledger, (VALUES ('revenue'), ('cogs')) AS measures(measure)
)
SELECT store_id, measure, coalesce(year_count, 0)::INT AS year_count,
    growth, 100 * (growth - 1) AS growth_pct, base AS base_level
FROM series
LEFT JOIN growths USING (store_id, measure)
LEFT JOIN bases USING (store_id, measure)

-- Each store's mean normalised value per calendar day.
WITH norms AS (
    SELECT *, revenue / nullif(avg(revenue) OVER own_year, 0) AS revenue_norm,
        cogs / nullif(avg(cogs) OVER own_year, 0) AS cogs_norm
    FROM (SELECT DISTINCT * FROM daily_ledger)
    WINDOW own_year AS (PARTITION BY store_id, year(sale_date))
)
SELECT store_id, month(sale_date)::INT AS month_no, day(sale_date)::INT AS day_no,
    avg(revenue_norm) AS revenue_factor, avg(cogs_norm) AS cogs_factor
FROM norms
GROUP BY ALL

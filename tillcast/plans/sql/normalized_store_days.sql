-- Each ledger day over the mean of its store's year.
SELECT *, revenue / nullif(avg(revenue) OVER own_year, 0) AS revenue_norm,
    cogs / nullif(avg(cogs) OVER own_year, 0) AS cogs_norm
FROM (SELECT DISTINCT * FROM daily_ledger)
WINDOW own_year AS (PARTITION BY store_id, year(sale_date))

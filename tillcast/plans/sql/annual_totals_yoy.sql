-- Each store's yearly totals and their change on its previous row.
WITH annual AS (
    SELECT store_id, year(sale_date)::INT AS sale_year, count(*) AS day_count,
        coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs
    FROM (SELECT DISTINCT * FROM daily_ledger)
    GROUP BY store_id, sale_year
)
SELECT *, revenue / nullif(lag(revenue) OVER by_year, 0) - 1 AS revenue_change,
    cogs / nullif(lag(cogs) OVER by_year, 0) - 1 AS cogs_change
FROM annual
WINDOW by_year AS (PARTITION BY store_id ORDER BY sale_year)

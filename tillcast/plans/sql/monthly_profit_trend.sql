-- Each store's monthly profit, flagging high revenue with a low margin.
WITH months AS (
    SELECT store_id, last_day(sale_date) AS month_end, sum(revenue) AS revenue, sum(cogs) AS cogs
    FROM (SELECT DISTINCT * FROM daily_ledger)
    WHERE revenue IS NOT NULL AND cogs IS NOT NULL
    GROUP BY store_id, month_end
),
margins AS (
    SELECT *, revenue - cogs AS gross_profit,
        (100 * gross_profit) / nullif(100 * revenue, 0) AS gross_margin
    FROM months
)
SELECT *, coalesce(
    revenue * 100 > median((revenue * 100)::DOUBLE) OVER store
    AND gross_margin < median(gross_margin) OVER store, false) AS high_revenue_low_margin
FROM margins
WINDOW store AS (PARTITION BY store_id)

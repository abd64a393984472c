-- The mean of each month and weekday over the store's overall mean.
WITH days AS (
    SELECT DISTINCT * FROM daily_ledger WHERE revenue IS NOT NULL
),
slots AS (
    SELECT *, 'month' AS season_kind, month(sale_date) AS slot FROM days
    UNION ALL
    SELECT *, 'weekday', isodow(sale_date) - 1 FROM days
)
SELECT store_id, season_kind, slot::INT AS slot, count(*) AS day_count,
    avg(revenue) AS mean_revenue, mean_revenue / nullif(overall, 0) AS season_index
FROM slots
JOIN (SELECT store_id, avg(revenue) AS overall FROM days GROUP BY store_id) USING (store_id)
GROUP BY store_id, season_kind, slot, overall

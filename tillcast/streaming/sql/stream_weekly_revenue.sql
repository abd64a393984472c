-- Booked days, revenue and cost per store and week.
WITH days AS (
    SELECT *, (date_trunc('week', sale_date) + INTERVAL 6 DAY)::DATE AS week_end
    FROM (SELECT DISTINCT * FROM daily_ledger)
)
SELECT store_id, week_end, count(*) AS day_count,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs
FROM days
GROUP BY store_id, week_end

-- Each store's weekly sums, with 0 for an empty week.
WITH days AS (
    SELECT *, (date_trunc('week', sale_date) + INTERVAL 6 DAY)::DATE AS week_end
    FROM (SELECT DISTINCT * FROM daily_ledger)
),
weeks AS (
    SELECT store_id,
        unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM days
    GROUP BY store_id
)
SELECT store_id, week_end, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs
FROM weeks
LEFT JOIN days USING (store_id, week_end)
GROUP BY store_id, week_end
